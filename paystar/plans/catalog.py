"""Catalog tables: declaring the star, storing snapshots, renaming.

These use Spark's catalog (``saveAsTable``), so tables can be queried by
name from SQL. Creating is idempotent: existing tables are left alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from paystar.streaming.payment_stream import PAYMENTS_SCHEMA


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Declared types of the star's tables.
STAR_SCHEMAS: Mapping[str, StructType] = {
    "payments": PAYMENTS_SCHEMA,
    "companies": _text("company_id", "company_name", "phone", "email", "country", "website"),
    "cardholders": _text(
        "user_id", "name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address"
    ),
    "cards": _text("card_id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date"),
    "products": StructType(
        [
            StructField("product_id", StringType()),
            StructField("product_name", StringType()),
            StructField("price", DecimalType(10, 2)),
            StructField("colour", StringType()),
            StructField("weight", DoubleType()),
            StructField("warehouse_id", StringType()),
        ]
    ),
    "purchases": _text("transaction_id", "product_id"),
}


def create_star_tables(
    spark: SparkSession, database: str, location: str | None = None, schemas: Mapping[str, StructType] = STAR_SCHEMAS
) -> list[str]:
    """Create the database and its empty typed tables unless they exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = []
    for name, schema in schemas.items():
        full = f"`{database}`.`{name}`"
        spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(full)
        names.append(full)
    return names


def materialize(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a catalog table, a snapshot that later loads do not change."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a catalog table (views stored on the old name stop resolving)."""
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
