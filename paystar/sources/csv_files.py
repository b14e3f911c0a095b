"""Loading delivered CSV files from storage with Spark's CSV reader.

The reader splits files across tasks, honours ``"`` quoting (a doubled
quote is one quote), skips each file's header and reads LF or CRLF lines.
Columns are bound by position as text; a line with the wrong number of
fields lands in the corrupt-record column and is rejected. Typed tables
then apply the same value checks as the line-based loaders in
:mod:`paystar.sources.feed_files`. A field that is empty or ``\\N``, as database
exports write it, is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paystar.sources import feed_files as ff

_CORRUPT = "_corrupt_record"


def read_delimited(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], sep: str = ","
) -> DataFrame:
    """Text fields of delimited files as an array ``_f``, with a reason for malformed lines."""
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField(_CORRUPT, StringType())])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    fields = F.transform(F.array(*[F.col(c) for c in columns]), lambda v: F.when(~v.isin("", "\\N"), v))
    # Spark parses a CSV row only for queries that read a data column, so the
    # malformed-line test also reads the joined fields (always true).
    parsed_row = F.length(F.concat_ws(sep, *[F.col(c) for c in columns])) >= 0
    return raw.select(
        fields.alias("_f"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.coalesce(F.col(_CORRUPT), F.concat_ws(sep, *[F.col(c) for c in columns])).alias("line"),
        F.when(F.col(_CORRUPT).isNotNull() & parsed_row, F.lit("field_count")).alias("_reason"),
    )


def load_csv(spark: SparkSession, paths, columns: Sequence[str], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Text tables (users, companies, cards): every field kept as written, empty ones and ``\\N`` as NULL."""
    parsed = read_delimited(spark, paths, columns, sep)
    return ff.result_tables(parsed, [ff.field(i).alias(c) for i, c in enumerate(columns)])


def load_users_multi_country(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The country user files appended into one table; repeated ids are kept."""
    return load_csv(spark, paths, ff.USER_COLUMNS)


def load_transactions_csv_files(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Semicolon-separated transaction files as typed payment rows."""
    parsed = ff.check_fields(read_delimited(spark, paths, ff.TRANSACTION_FIELDS, ";"), ff.transaction_checks())
    return ff.result_tables(parsed, ff.transaction_columns())


def load_products_csv_files(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """The product catalogue file with numeric prices."""
    parsed = ff.check_fields(read_delimited(spark, paths, ff.PRODUCT_FIELDS), ff.product_checks())
    return ff.result_tables(parsed, ff.product_columns())
