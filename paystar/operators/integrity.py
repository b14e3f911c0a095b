"""Integrity audits after an unchecked load: keys, references, widths, values.

The audits report problems as rows instead of enforcing constraints, as a
Parquet table cannot hold keys. Counting audits group by the referenced
value first (a partial aggregate), so a value held by a large share of rows
is one row before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import seconds_between

# Primary keys of the star's tables.
PRIMARY_KEYS = {
    "payments": "transaction_id",
    "companies": "company_id",
    "cardholders": "user_id",
    "cards": "card_id",
    "products": "product_id",
}

# Declared foreign keys: (child table, column, parent table, key).
RELATIONSHIPS = (
    ("payments", "card_id", "cards", "card_id"),
    ("payments", "business_id", "companies", "company_id"),
    ("payments", "user_id", "cardholders", "user_id"),
    ("cards", "user_id", "cardholders", "user_id"),
)

# Declared widths of the incoming payment text columns, in characters.
PAYMENT_WIDTHS = {"transaction_id": 100, "card_id": 10, "business_id": 10, "product_ids": 20, "user_id": 5}


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row count."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("key_value").isNull() | (F.col("n") > 1))
    )


def key_violation_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """NULL or repeated primary keys across the star's tables."""
    parts = [
        primary_key_violations(tables[name], key).select(F.lit(name).alias("table_name"), "key_value", "n")
        for name, key in keys.items()
    ]
    return reduce(DataFrame.unionByName, parts)


KEY_VIOLATION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS n FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    The broken references are found among the distinct ones first. They are few,
    so that the child rows need no shuffle to meet them.
    """
    keys = parent.select(F.col(pk).alias(fk))
    broken = child.select(fk).filter(F.col(fk).isNotNull()).distinct().join(keys, fk, "left_anti")
    return child.join(broken, fk, "left_semi")


def payment_orphans(
    payments: DataFrame, cards: DataFrame, companies: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Payment rows whose card, company or user has no parent row, one row per broken reference."""
    checks = (("card", "card_id", cards, "card_id"),
              ("company", "business_id", companies, "company_id"),
              ("user", "user_id", cardholders, "user_id"))
    parts = [
        foreign_key_violations(payments.select("transaction_id", "received_at", fk), fk, parent, pk).select(
            "transaction_id", "received_at", F.lit(label).alias("relationship"), F.col(fk).alias("missing_key")
        )
        for label, fk, parent, pk in checks
    ]
    return reduce(DataFrame.unionByName, parts)


PAYMENT_ORPHANS_SQL = """
SELECT transaction_id, received_at, 'card' AS relationship, card_id AS missing_key FROM payments
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
UNION ALL
SELECT transaction_id, received_at, 'company', business_id FROM payments
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
UNION ALL
SELECT transaction_id, received_at, 'user', user_id FROM payments
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cardholders WHERE user_id IS NOT NULL)
"""


def audit_relationships(
    tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS
) -> DataFrame:
    """Orphan reference count per declared foreign key; 0 when clean.

    References are counted per distinct value before the anti-join.
    """
    parts = []
    for child, fk, parent, pk in relationships:
        refs = tables[child].filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("_n"))
        orphans = refs.join(tables[parent].select(F.col(pk).alias(fk)), fk, "left_anti")
        label = f"{child}.{fk} -> {parent}.{pk}"
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans")).select(
                F.lit(label).alias("relationship"), "orphans"
            )
        )
    return reduce(DataFrame.unionByName, parts)


AUDIT_RELATIONSHIPS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{fk} -> {p}.{pk}' AS relationship, COUNT(*) AS orphans FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in RELATIONSHIPS
)


def _first_too_wide(widths: Mapping[str, int]):
    checks = [(F.col(c).isNotNull() & (F.length(c) > w), c) for c, w in widths.items()]
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def conform_schema(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    widths: Mapping[str, int] | None = None,
    renames: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply declared types, widths and names to incoming rows.

    A row conforms when every typed column casts (``try_cast`` is not NULL
    unless the input was NULL) and every width-limited text is NULL or fits.
    Returns ``(valid, rejected)``; rejected rows keep their input columns
    and the first failing column as ``reason``.
    """
    types, widths, renames = dict(types or {}), dict(widths or {}), dict(renames or {})
    reason = None
    for c, t in types.items():
        bad = F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()
        reason = F.when(bad, F.lit(c)) if reason is None else reason.when(bad, F.lit(c))
    for c, w in widths.items():
        bad = F.col(c).isNotNull() & (F.length(c) > w)
        reason = F.when(bad, F.lit(c)) if reason is None else reason.when(bad, F.lit(c))
    checked = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    valid = checked.filter(F.col("reason").isNull()).select(
        *[(F.col(c).try_cast(types[c]) if c in types else F.col(c)).alias(renames.get(c, c)) for c in df.columns]
    )
    return valid, checked.filter(F.col("reason").isNotNull())


def conform_payments(payments: DataFrame, widths: Mapping[str, int] = PAYMENT_WIDTHS) -> DataFrame:
    """Incoming payment rows within the declared widths, ``business_id`` named ``company_id``."""
    ok = payments.filter(_first_too_wide(widths).isNull())
    return ok.withColumnRenamed("business_id", "company_id")


def conform_rejects(payments: DataFrame, widths: Mapping[str, int] = PAYMENT_WIDTHS) -> DataFrame:
    """Incoming payment rows that break a width, with the first offending column."""
    reason = _first_too_wide(widths)
    return payments.select("transaction_id", "received_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _width_case() -> str:
    return "CASE " + " ".join(
        f"WHEN {c} IS NOT NULL AND length({c}) > {w} THEN '{c}'" for c, w in PAYMENT_WIDTHS.items()
    ) + " END"


CONFORM_PAYMENTS_SQL = f"""
SELECT * RENAME (business_id AS company_id) FROM payments WHERE ({_width_case()}) IS NULL
"""

CONFORM_REJECTS_SQL = f"""
SELECT transaction_id, received_at, {_width_case()} AS reason FROM payments WHERE ({_width_case()}) IS NOT NULL
"""


def invalid_coordinates(payments: DataFrame) -> DataFrame:
    """Delivered rows whose latitude or longitude lies outside the valid range (NaN included)."""
    lat, lon = F.col("lat"), F.col("longitude")
    bad_lat = lat.isNotNull() & (F.isnan(lat) | (lat < -90) | (lat > 90))
    bad_lon = lon.isNotNull() & (F.isnan(lon) | (lon < -180) | (lon > 180))
    return payments.filter(bad_lat | bad_lon).select("transaction_id", "received_at", "lat", "longitude")


INVALID_COORDINATES_SQL = """
SELECT transaction_id, received_at, lat, longitude FROM payments
WHERE (lat IS NOT NULL AND (isnan(lat) OR lat < -90 OR lat > 90))
   OR (longitude IS NOT NULL AND (isnan(longitude) OR longitude < -180 OR longitude > 180))
"""


def duplicate_payment_report(payments: DataFrame) -> DataFrame:
    """Transactions delivered more than once: rows, distinct versions, first and last arrival."""
    every_column = F.struct(*[F.col(c) for c in payments.columns])
    return (
        payments.groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(every_column).alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )


DUPLICATE_PAYMENT_REPORT_SQL = """
SELECT transaction_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (card_id, business_id, ts, amount, declined, product_ids, user_id, lat, longitude, received_at)) AS n_versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM payments GROUP BY transaction_id HAVING COUNT(*) > 1
"""


def late_payment_report(payments: DataFrame, allowed_delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Per month of payment time: delivered rows, late rows and the longest delay in seconds."""
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    allowed = allowed_delay / dt.timedelta(seconds=1)
    rows = payments.filter(F.col("ts").isNotNull()).select(
        F.trunc(F.to_date("ts"), "month").alias("month"), delay.alias("_delay"), F.floor(delay).cast("long").alias("_s")
    )
    return rows.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_delay") > F.lit(allowed).cast("decimal(20,6)")).alias("n_late"),
        F.max("_s").alias("max_delay_seconds"),
    )


LATE_PAYMENT_REPORT_SQL = """
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS n_late,
       MAX(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_seconds
FROM payments WHERE ts IS NOT NULL GROUP BY 1
"""
