"""Comparing deliveries of the same tables, such as CSV files and SQL dumps, and applying them to the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.sources import feed_files, sql_dumps

#: Columns that say where a row was delivered, not what it holds.
ORIGIN = ("file_name", "line_no")


def numbered_by_delivery(feed_lines: DataFrame) -> DataFrame:
    """``feed_lines`` with ``line_no`` in the order of all deliveries instead of within a file; headers keep theirs."""
    header = ~F.col("file_name").rlike(sql_dumps.DUMP_FILES) & (F.col("line_no") <= 1)
    return feed_lines.withColumn("line_no", F.when(header, F.col("line_no").cast("long")).otherwise(F.col("line_id") + 2))


def _latest(rows: DataFrame, key: str) -> DataFrame:
    newest = Window.partitionBy(key).orderBy(F.col("line_no").desc())
    return rows.filter(F.col(key).isNotNull()).withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n", "file_name", "line_no")


def compare_rows(files: DataFrame, dumps: DataFrame, key: str) -> DataFrame:
    """Every key of two deliveries: ``key_value``, ``difference`` (NULL if its rows agree) and ``changed_columns``.

    The latest row of a key counts. NULL and empty text are equal.
    """
    columns = sorted(c for c in set(files.columns) & set(dumps.columns) if c not in (key, *ORIGIN))
    kinds = dict(files.dtypes)

    def value(side: str, name: str) -> Column:
        v = F.col(f"{side}.{name}")
        return F.nullif(v, F.lit("")) if kinds[name] == "string" else v

    a, b = (_latest(df.select(key, *columns, *ORIGIN), key).select(key, F.struct(*columns).alias(side)) for df, side in ((files, "a"), (dumps, "b")))
    differing = [F.when(~value("a", c).eqNullSafe(value("b", c)), F.lit(c)) for c in columns]
    changed = F.nullif(F.concat_ws(",", *differing), F.lit(""))
    difference = (
        F.when(F.col("b").isNull(), "only in files").when(F.col("a").isNull(), "only in dumps").when(changed.isNotNull(), "changed")
    )
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    return a.join(b, key, "full").select(F.col(key).alias("key_value"), difference.alias("difference"), F.when(both, changed).alias("changed_columns"))


def compare_deliveries(feed_lines: DataFrame) -> DataFrame:
    """:func:`compare_rows` for users, companies, cards and transactions, with their ``table_name``."""
    lines = numbered_by_delivery(feed_lines)
    pairs = {
        "users": (feed_files.load_users_csv(lines)[0], sql_dumps.parse_dump_users(lines), "user_id"),
        "companies": (feed_files.load_companies_csv(lines)[0], sql_dumps.parse_dump_companies(lines), "company_id"),
        "cards": (feed_files.load_cards_csv(lines)[0], sql_dumps.parse_dump_cards(lines), "card_id"),
        "transactions": (feed_files.load_transactions_csv(lines)[0], sql_dumps.parse_dump_transactions(lines), "transaction_id"),
    }
    return reduce(DataFrame.unionByName, [compare_rows(*pair).select(F.lit(name).alias("table_name"), "*") for name, pair in pairs.items()])


def delivered_details(feed_lines: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """Key and delivered details of ``companies``, ``cardholders`` and ``cards``: per key, the last value given of each column.

    Files and dumps count together, in the order in which their lines arrived.
    """
    lines = numbered_by_delivery(feed_lines)
    sources = {
        "companies": ("company_id", feed_files.load_companies_csv(lines)[0], sql_dumps.parse_dump_companies(lines)),
        "cardholders": ("user_id", feed_files.load_users_csv(lines)[0], sql_dumps.parse_dump_users(lines)),
        "cards": ("card_id", feed_files.load_cards_csv(lines)[0], sql_dumps.parse_dump_cards(lines)),
    }
    details = {}
    for name, (key, files, dumps) in sources.items():
        rows = files.unionByName(dumps, allowMissingColumns=True).filter(F.col(key).isNotNull())
        given = [c for c in rows.columns if c not in (key, *ORIGIN)]
        last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c) for c in given]
        details[name] = key, rows.groupBy(key).agg(*last)
    return details


def with_details(table: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """``table`` with every value that ``details`` gives, and a new row for each key that it lacks.

    ``details`` has one row per key; its NULLs change nothing. A key's rows are all updated.
    """
    given = details.select(key, F.struct(*[c for c in details.columns if c != key]).alias("_given"))
    values = [F.coalesce(F.col("_given")[c], F.col(c)).alias(c) if c in details.columns and c != key else F.col(c) for c in table.columns]
    new = details.join(table.select(key), key, "left_anti")
    return table.join(given, key, "left").select(*values).unionByName(new, allowMissingColumns=True)


def applied_changes(table: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """What :func:`with_details` does: ``key_value``, ``action`` ('added' or 'changed') and ``changed_columns`` by name."""
    columns = sorted(c for c in details.columns if c != key)
    given = details.select(key, F.struct(*columns).alias("_given"))
    differs = [F.max(F.col("_given")[c].isNotNull() & ~F.col("_given")[c].eqNullSafe(F.col(c))).alias(c) for c in columns]
    changed = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in columns])
    known = table.join(given, key).groupBy(key).agg(*differs).select(F.col(key).alias("key_value"), F.lit("changed").alias("action"), changed.alias("changed_columns"))
    new = details.join(table.select(key), key, "left_anti")
    added = new.select(F.col(key).alias("key_value"), F.lit("added").alias("action"), F.lit(None).cast("string").alias("changed_columns"))
    return known.filter(F.col("changed_columns") != "").unionByName(added)
