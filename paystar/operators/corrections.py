"""Corrections to the star's tables, each returning a new DataFrame.

Parquet tables take no in-place ``UPDATE`` or ``DELETE``; a correction is a
new version of the table, written to a new location by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from paystar.functions.columns import expiry_date


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Overwrite columns on the rows where ``condition`` is true."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows given as a subset of the table's columns, cast to its types.

    Columns the rows omit become NULL; text values are cast as the table
    declares (``try_cast``, so an unreadable value becomes NULL).
    """
    types = dict(table.dtypes)
    unknown = [c for c in rows.columns if c not in types]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    typed = rows.select(*[F.col(c).try_cast(types[c]).alias(c) for c in rows.columns])
    return table.unionByName(typed, allowMissingColumns=True)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def change_column_type(
    df: DataFrame, column: str, dtype: DataType | str, convert: Callable[[str], Column] | None = None
) -> DataFrame:
    """Retype one column; ``convert`` reads old values that a cast can't. Values that don't fit become NULL."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r}")
    value = convert(column) if convert else F.col(column)
    return df.withColumn(column, value.try_cast(dtype))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, refusing names the table does not have."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*columns)


def insert_dimension_stubs(
    payments: DataFrame, companies: DataFrame, fk: str = "business_id", pk: str = "company_id"
) -> DataFrame:
    """Add a key-only dimension row for every referenced key that is missing.

    By default the dimension is companies, referenced by ``business_id``;
    ``fk`` and ``pk`` name other pairs (``card_id`` and cards, ``user_id``
    and cardholders). Stubs have every other column NULL. Distinct
    references are found with a partial aggregate first, so a heavy key
    costs one row before the anti-join.
    """
    refs = payments.select(F.col(fk).alias(pk)).filter(F.col(pk).isNotNull()).distinct()
    missing = refs.join(companies.select(pk), pk, "left_anti")
    return companies.unionByName(missing, allowMissingColumns=True)


INSERT_DIMENSION_STUBS_SQL = """
SELECT * FROM companies
UNION ALL
SELECT DISTINCT business_id, NULL, NULL, NULL, NULL, NULL FROM payments
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM companies)
"""


def latest_card_fixes(card_fixes: DataFrame) -> DataFrame:
    """Per card, the IBAN of the fix with the latest ``fixed_at``, ties to the largest ``fix_id``."""
    return card_fixes.groupBy("card_id").agg(
        F.max(F.struct("fixed_at", "fix_id", "iban")).getField("iban").alias("_fixed_iban")
    )


def apply_card_iban_fixes(cards: DataFrame, card_fixes: DataFrame) -> DataFrame:
    """Cards with audited IBAN corrections applied; fixes for unknown cards are ignored."""
    fixed = cards.join(latest_card_fixes(card_fixes), "card_id", "left")
    return fixed.withColumn(
        "iban", F.when(F.col("_fixed_iban").isNotNull(), F.col("_fixed_iban")).otherwise(F.col("iban"))
    ).select(*cards.columns)


APPLY_CARD_IBAN_FIXES_SQL = """
WITH f AS (
    SELECT card_id, iban FROM card_fixes
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fixed_at DESC, fix_id DESC) = 1)
SELECT k.card_id, k.user_id, COALESCE(f.iban, k.iban) AS iban, k.pan, k.pin, k.cvv, k.track1, k.track2, k.expiring_date
FROM cards k LEFT JOIN f ON f.card_id = k.card_id
"""


def unknown_card_fixes(cards: DataFrame, card_fixes: DataFrame) -> DataFrame:
    """Fixes that name no card."""
    return card_fixes.join(cards.select("card_id"), "card_id", "left_anti")


def remove_voided_payments(payments: DataFrame, payment_voids: DataFrame) -> DataFrame:
    """Every delivered payment row whose transaction has no void request."""
    voided = payment_voids.select("transaction_id").distinct()
    return payments.join(voided, "transaction_id", "left_anti")


REMOVE_VOIDED_PAYMENTS_SQL = """
SELECT * FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM payment_voids v WHERE v.transaction_id = p.transaction_id)
"""


def unmatched_voids(payments: DataFrame, payment_voids: DataFrame) -> DataFrame:
    """Void requests that name no delivered payment."""
    ids = payments.select("transaction_id").distinct()
    return payment_voids.join(ids, "transaction_id", "left_anti")


def migrate_expiry_dates(cards: DataFrame) -> DataFrame:
    """``MM/DD/YY`` expiry text as dates; the original text is kept beside it."""
    return cards.select(
        "card_id", F.col("expiring_date").alias("expiry_text"), expiry_date("expiring_date").alias("expiring_date")
    )


MIGRATE_EXPIRY_DATES_SQL = """
SELECT card_id, expiring_date AS expiry_text,
       CASE WHEN regexp_full_match(expiring_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
            THEN TRY_CAST(
                 CAST(CASE WHEN CAST(substr(expiring_date, 7, 2) AS INTEGER) >= 70
                           THEN 1900 ELSE 2000 END + CAST(substr(expiring_date, 7, 2) AS INTEGER) AS VARCHAR)
                 || '-' || substr(expiring_date, 1, 2) || '-' || substr(expiring_date, 4, 2) AS DATE) END AS expiring_date
FROM cards
"""


def unreadable_expiry_dates(cards: DataFrame) -> DataFrame:
    """Cards whose non-null expiry text is not a valid date."""
    return migrate_expiry_dates(cards).filter(F.col("expiry_text").isNotNull() & F.col("expiring_date").isNull())


def masked_cards(cards: DataFrame) -> DataFrame:
    """The cards table without the card number."""
    return drop_columns(cards, "pan")


MASKED_CARDS_SQL = "SELECT * EXCLUDE (pan) FROM cards"


def _without_number(track: str, start: str, end: str) -> Column:
    """Track data without the text between ``start`` and the first ``end``; NULL if it isn't of that form or still holds the number."""
    form = f"(?s)^{start}[^{end}]*\\{end}"
    cleared = F.when(F.col(track).rlike(form), F.regexp_replace(track, form, start + end))
    number = F.replace(F.coalesce("pan", F.lit("")), F.lit(" "), F.lit(""))
    return F.when((number == "") | ~F.contains(cleared, number), cleared).alias(track)


def shareable_cards(cards: DataFrame) -> DataFrame:
    """The cards table without number, PIN and CVV, the number also taken out of the track data."""
    return cards.select(
        "card_id", "user_id", "iban", _without_number("track1", "%B", "^"), _without_number("track2", ";", "="), "expiring_date"
    )


SHAREABLE_CARDS_SQL = """
WITH cleared AS (
    SELECT *, replace(COALESCE(pan, ''), ' ', '') AS number,
           CASE WHEN track1 LIKE '%B%^%' AND starts_with(track1, '%B') THEN '%B' || substr(track1, instr(track1, '^')) END AS t1,
           CASE WHEN starts_with(track2, ';') AND contains(track2, '=') THEN ';' || substr(track2, instr(track2, '=')) END AS t2
    FROM cards)
SELECT card_id, user_id, iban,
       CASE WHEN number = '' OR NOT contains(t1, number) THEN t1 END AS track1,
       CASE WHEN number = '' OR NOT contains(t2, number) THEN t2 END AS track2, expiring_date
FROM cleared
"""


def corrected_cards(cards: DataFrame, card_fixes: DataFrame) -> DataFrame:
    """Typed expiry dates, IBAN fixes applied, card numbers removed."""
    fixed = apply_card_iban_fixes(cards, card_fixes)
    return masked_cards(change_column_type(fixed, "expiring_date", "date", expiry_date))
