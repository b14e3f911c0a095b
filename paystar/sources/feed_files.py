"""Loaders for the delivered CSV files, given as one row per physical line.

Each file arrives as rows of ``(file_name, line_no, line)``. A loader keeps
the lines of its files, skips each file's header (line 1) and blank lines,
drops one trailing carriage return, splits the line on separators outside
double quotes, and accepts it when the field count and value shapes are
right. Every step is a column expression, so a file's lines are parsed in
parallel wherever they sit, and nothing depends on line or file order.

Each loader returns ``(accepted, rejected)``. Rejected lines keep their
file name, line number, text and a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.columns import (
    PRICE_PATTERN,
    parsed_fields,
    parses_as_amount,
    parses_as_decimal,
    parses_as_flag,
    parses_as_timestamp,
    strip_carriage_return,
)

USER_COLUMNS = (
    "user_id", "name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address"
)
COMPANY_COLUMNS = ("company_id", "company_name", "phone", "email", "country", "website")
CARD_COLUMNS = ("card_id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date")
TRANSACTION_FIELDS = (
    "transaction_id", "card_id", "company_id", "ts", "amount", "declined", "product_ids", "user_id", "lat", "longitude"
)
PRODUCT_FIELDS = ("product_id", "product_name", "price", "colour", "weight", "warehouse_id")

# File name patterns of each delivered table.
USERS_FILES = r"^users_.*\.csv\z"
COMPANIES_FILES = r"^companies_.*\.csv\z"
CARDS_FILES = r"^credit_cards_.*\.csv\z"
TRANSACTIONS_FILES = r"^transactions_.*\.csv\z"
PRODUCTS_FILES = r"^products_.*\.csv\z"

REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def data_lines(feed_lines: DataFrame, file_pattern: str) -> DataFrame:
    """Non-blank lines after the header of the files matching ``file_pattern``."""
    return (
        feed_lines.filter(F.col("file_name").rlike(file_pattern) & (F.col("line_no") > 1))
        .select("file_name", "line_no", strip_carriage_return("line").alias("line"))
        .filter(F.col("line") != "")
    )


def split_lines(lines: DataFrame, sep: str, width: int) -> DataFrame:
    """Lines with their fields ``_f`` and ``_reason`` 'field_count' when the count is wrong."""
    with_fields = lines.withColumn("_f", parsed_fields("line", sep))
    return with_fields.withColumn("_reason", F.when(F.size("_f") != width, F.lit("field_count")))


def check_fields(parsed: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Keep an earlier reason, else record the first failed value check."""
    reason = F.col("_reason")
    for name, ok in checks:
        reason = F.when(reason.isNotNull(), reason).when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    return parsed.withColumn("_reason", reason)


def _split(lines: DataFrame, sep: str, checks: Sequence[tuple[str, Column]], width: int) -> DataFrame:
    return check_fields(split_lines(lines, sep, width), checks)


def field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def result_tables(parsed: DataFrame, columns: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    accepted = parsed.filter(F.col("_reason").isNull()).select(*columns, "file_name", "line_no")
    rejected = parsed.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return accepted, rejected


def _text_table(feed_lines: DataFrame, pattern: str, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    parsed = _split(data_lines(feed_lines, pattern), ",", [], len(names))
    return result_tables(parsed, [field(i).alias(n) for i, n in enumerate(names)])


def load_users_csv(feed_lines: DataFrame, pattern: str = USERS_FILES) -> tuple[DataFrame, DataFrame]:
    """The country user files appended into one users table; repeated ids kept."""
    return _text_table(feed_lines, pattern, USER_COLUMNS)


def load_companies_csv(feed_lines: DataFrame, pattern: str = COMPANIES_FILES) -> tuple[DataFrame, DataFrame]:
    """Company files as text columns, values kept exactly."""
    return _text_table(feed_lines, pattern, COMPANY_COLUMNS)


def load_cards_csv(feed_lines: DataFrame, pattern: str = CARDS_FILES) -> tuple[DataFrame, DataFrame]:
    """Credit card files as text columns; PINs and CVVs keep leading zeros."""
    return _text_table(feed_lines, pattern, CARD_COLUMNS)


def _present_and(value: Column, ok: Column) -> Column:
    return value.isNull() | ok


def transaction_checks() -> list[tuple[str, Column]]:
    """Value checks of a transaction line: non-empty values must parse."""
    ts, amount, declined, lat, lon = (field(i) for i in (3, 4, 5, 8, 9))
    return [
        ("timestamp", _present_and(ts, parses_as_timestamp(ts))),
        ("amount", _present_and(amount, parses_as_amount(amount))),
        ("declined", _present_and(declined, parses_as_flag(declined))),
        ("lat", _present_and(lat, parses_as_decimal(lat))),
        ("longitude", _present_and(lon, parses_as_decimal(lon))),
    ]


def transaction_columns() -> list[Column]:
    """Typed payment columns of an accepted transaction line."""
    return [
        field(0).alias("transaction_id"),
        field(1).alias("card_id"),
        field(2).alias("company_id"),
        field(3).try_cast("timestamp_ntz").alias("ts"),
        field(4).try_cast("decimal(10,2)").alias("amount"),
        (field(5) == F.lit("1")).alias("declined"),
        field(6).alias("product_ids"),
        field(7).alias("user_id"),
        field(8).try_cast("float").alias("lat"),
        field(9).try_cast("float").alias("longitude"),
    ]


def load_transactions_csv(feed_lines: DataFrame, pattern: str = TRANSACTIONS_FILES) -> tuple[DataFrame, DataFrame]:
    """Semicolon-separated transaction files as typed payment rows.

    A non-empty value must parse: a real ``yyyy-MM-dd HH:mm:ss`` time, an
    amount with at most two decimals fitting decimal(10,2), a 0/1 flag and
    decimal coordinates.
    """
    parsed = _split(data_lines(feed_lines, pattern), ";", transaction_checks(), len(TRANSACTION_FIELDS))
    return result_tables(parsed, transaction_columns())


def _price_number(price: Column) -> Column:
    return F.substring(price, 2, 1 << 20).try_cast("decimal(10,2)")


def product_checks() -> list[tuple[str, Column]]:
    """A price is empty or '$' and a number with at most two decimals; a weight is empty or a number."""
    price, weight = field(2), field(4)
    return [
        ("price", _present_and(price, price.rlike(PRICE_PATTERN) & _price_number(price).isNotNull())),
        ("weight", _present_and(weight, parses_as_decimal(weight))),
    ]


def product_columns() -> list[Column]:
    return [
        field(0).alias("product_id"),
        field(1).alias("product_name"),
        _price_number(field(2)).alias("price"),
        field(3).alias("colour"),
        field(4).try_cast("double").alias("weight"),
        field(5).alias("warehouse_id"),
    ]


def load_products_csv(feed_lines: DataFrame, pattern: str = PRODUCTS_FILES) -> tuple[DataFrame, DataFrame]:
    """The product catalogue file with numeric prices and weights.

    ``#`` and ``--`` inside values are data, not comments.
    """
    parsed = _split(data_lines(feed_lines, pattern), ",", product_checks(), len(PRODUCT_FIELDS))
    return result_tables(parsed, product_columns())


# Loaders of the delivered files, by target table.
FILE_LOADERS = {
    "users": (load_users_csv, r"^users_(usa|uk|ca)_.*\.csv\z"),
    "companies": (load_companies_csv, COMPANIES_FILES),
    "cards": (load_cards_csv, CARDS_FILES),
    "transactions": (load_transactions_csv, TRANSACTIONS_FILES),
    "products": (load_products_csv, PRODUCTS_FILES),
}
