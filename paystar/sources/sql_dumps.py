"""Parsing SQL dump files of one-row ``INSERT`` statements as a Spark job.

A dump is read as text lines. Lines of the form
``INSERT INTO <table> (<columns>) VALUES (<values>);`` are parsed with
column expressions: the column list is split on commas, the value list on
commas outside quoted literals, and values are bound to columns by name.
``USE``, ``SET``, comments and blank lines are ignored. A statement whose
value count differs from its column count, or whose typed values do not
parse, is rejected with its file name and line number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import (
    parses_as_amount,
    parses_as_decimal,
    parses_as_flag,
    parses_as_timestamp,
)

DUMP_FILES = r"\.sql\z"
_STATEMENT = r"(?s)^\s*INSERT\s+INTO\s+(\w+)\s*\(([^)]*)\)\s*VALUES\s*\((.*)\)\s*;?\s*\z"

# Each dump table: its quote character and output columns, named from the
# statement's column list (source name -> output name).
DUMP_TABLES: Mapping[str, tuple[str, Mapping[str, str]]] = {
    "company": ("'", {"id": "company_id", "company_name": "company_name", "phone": "phone", "email": "email",
                      "country": "country", "website": "website"}),
    "credit_card": ("'", {"id": "card_id", "iban": "iban", "pan": "pan", "pin": "pin", "cvv": "cvv",
                          "expiring_date": "expiring_date"}),
    "user": ('"', {"id": "user_id", "name": "name", "surname": "surname", "phone": "phone", "email": "email",
                   "birth_date": "birth_date", "country": "country", "city": "city", "postal_code": "postal_code",
                   "address": "address"}),
    "transaction": ("'", {"id": "transaction_id", "credit_card_id": "card_id", "company_id": "company_id",
                          "user_id": "user_id", "timestamp": "ts", "amount": "amount", "declined": "declined",
                          "lat": "lat", "longitude": "longitude"}),
}


def insert_lines(feed_lines: DataFrame, table: str | None = None, file_pattern: str = DUMP_FILES) -> DataFrame:
    """Dump lines that start (after blanks) with ``INSERT INTO <table>``."""
    name = r"(company|credit_card|user|transaction)" if table is None else table
    return feed_lines.filter(
        F.col("file_name").rlike(file_pattern) & F.col("line").rlike(rf"^\s*INSERT\s+INTO\s+{name}\s*\(")
    ).select(
        "file_name",
        "line_no",
        "line",
        F.regexp_extract("line", r"^\s*INSERT\s+INTO\s+(\w+)", 1).alias("target_table"),
    )


def _pieces(text: Column, q: str) -> Column:
    """The values of a statement as written, split at commas outside quotes."""
    # Each value is matched with the comma before it (one is put in front).
    pattern = rf",((?:[^,{q}]++|{q}[^{q}]*+(?:{q}|\z))*+)"
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(pattern), 1), lambda v: F.trim(v))


def _malformed(v: Column, q: str) -> Column:
    """Whether a value has quotes without being one whole literal."""
    return v.contains(q) & ~v.rlike(f"^{q}(?:[^{q}]++|{q}{q})*+{q}\\z")


def _literal(v: Column, q: str) -> Column:
    """A quoted literal's exact content (a doubled quote is one); bare NULL or nothing is NULL."""
    quoted = v.rlike(f"(?s)^{q}(.*){q}\\z")
    content = F.regexp_replace(F.regexp_extract(v, f"(?s)^{q}(.*){q}\\z", 1), q + q, q)
    return F.when(quoted, content).when((F.upper(v) != "NULL") & (v != ""), v)


def _parsed(lines: DataFrame, quote: str) -> DataFrame:
    shape = lines.withColumn("_ok_shape", F.col("line").rlike(_STATEMENT))
    cols = F.transform(F.split(F.regexp_extract("line", _STATEMENT, 2), ","), lambda c: F.trim(c))
    pieces = _pieces(F.regexp_extract("line", _STATEMENT, 3), quote)
    vals = F.transform("_pieces", lambda v: _literal(v, quote))
    return shape.withColumn("_cols", cols).withColumn("_pieces", pieces).withColumn("_vals", vals).withColumn(
        "_reason",
        F.when(~F.col("_ok_shape"), F.lit("statement"))
        .when(F.size(F.array_distinct("_cols")) != F.size("_cols"), F.lit("column_list"))
        .when(F.size("_vals") != F.size("_cols"), F.lit("value_count"))
        .when(F.exists("_pieces", lambda v: _malformed(v, quote)), F.lit("literal")),
    )


def _value(name: str) -> Column:
    return F.try_element_at(F.col("_map"), F.lit(name))


_TYPED_CHECKS = (
    ("timestamp", parses_as_timestamp),
    ("amount", parses_as_amount),
    ("declined", parses_as_flag),
    ("lat", parses_as_decimal),
    ("longitude", parses_as_decimal),
)


def parse_dump(feed_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of one dump table and its rejected statements.

    A statement belongs only to the table it names, even when a file holds
    several tables.
    """
    quote, names = DUMP_TABLES[table]
    parsed = _parsed(insert_lines(feed_lines, table), quote).filter(F.col("target_table") == table)
    aligned = (F.size("_vals") == F.size("_cols")) & (F.size(F.array_distinct("_cols")) == F.size("_cols"))
    good_shape = parsed.filter(F.col("_reason").isNull()).withColumn(
        "_map", F.when(aligned, F.map_from_arrays(F.col("_cols"), F.col("_vals")))
    )
    if table == "transaction":
        reason = None
        for name, check in _TYPED_CHECKS:
            v = _value(name)
            bad = v.isNotNull() & ~F.coalesce(check(v), F.lit(False))
            reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
        good_shape = good_shape.withColumn("_reason", reason)
    accepted = good_shape.filter(F.col("_reason").isNull())
    out = [_typed(table, src, dst) for src, dst in names.items()]
    rows = accepted.select(*out, "file_name", "line_no")
    rejected = parsed.filter(F.col("_reason").isNotNull()).unionByName(
        good_shape.filter(F.col("_reason").isNotNull()).drop("_map")
    ).select("file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return rows, rejected


def _typed(table: str, src: str, dst: str) -> Column:
    v = _value(src)
    if table != "transaction":
        return v.alias(dst)
    if dst == "ts":
        return v.try_cast("timestamp_ntz").alias(dst)
    if dst == "amount":
        return v.try_cast("decimal(10,2)").alias(dst)
    if dst == "declined":
        return (v == F.lit("1")).alias(dst)
    if dst in ("lat", "longitude"):
        return v.try_cast("float").alias(dst)
    return v.alias(dst)


def parse_dump_companies(feed_lines: DataFrame) -> DataFrame:
    return parse_dump(feed_lines, "company")[0]


def parse_dump_cards(feed_lines: DataFrame) -> DataFrame:
    return parse_dump(feed_lines, "credit_card")[0]


def parse_dump_users(feed_lines: DataFrame) -> DataFrame:
    return parse_dump(feed_lines, "user")[0]


def parse_dump_transactions(feed_lines: DataFrame) -> DataFrame:
    return parse_dump(feed_lines, "transaction")[0]


def dump_tables(
    feed_lines: DataFrame, tables: Sequence[str] = tuple(DUMP_TABLES)
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Every dump table with its rejects."""
    return {t: parse_dump(feed_lines, t) for t in tables}
