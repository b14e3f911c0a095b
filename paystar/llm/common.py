"""Shared pieces of the training-data operators: words, row keys, lineage cuts, running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.tables import ensure_checkpoint_dir

#: A word: a stretch of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows and bytes (as JSON) up to which a table may be sent whole to every executor.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16_000_000

#: Rows for which a packed table keeps a partition, and the fewest partitions that it keeps.
PACKED_ROWS = 10_000
PACKED_PARTITIONS = 8


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split of documents (NULL counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def row_key(doc_id: Column, text: Column) -> Column:
    """A key of a document row that is never NULL; rows with equal id and text share it."""
    return F.xxhash64(doc_id, F.coalesce(doc_id.cast("string"), F.lit("?")), text, text.isNull())


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from there.

    Lost executors then cost at most the tasks since the cut, and values that
    depend on how rows were dealt out (row numbers) stay fixed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cut_and_pack(df: DataFrame) -> DataFrame:
    """:func:`cut` for tables of short rows that are shuffled often: they go on in as few partitions as their rows need.

    Each shuffle writes files for every partition that it reads, however few rows that has.
    """
    df = cut(df)
    return df.coalesce(max(PACKED_PARTITIONS, -(-df.count() // PACKED_ROWS)))


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only if the (already cut) table is small; otherwise Spark shuffles it.

    ``rows`` gives the number of rows where it is known, for tables of plain numbers only.
    """
    if rows is not None:
        return F.broadcast(df) if rows <= BROADCAST_ROWS else df
    count, size = df.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if count <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES else df


def running_total(df: DataFrame, group: str, order: str, amount: str, out: str, rows: int) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows that stand before this one in its group.

    The order within a group is pseudo-random but fixed by the long column
    ``order``. No task sees a whole group: each group is cut into about
    sqrt(``rows``) slices, whose sums are added up first, and only rows of one
    slice are sorted together. ``df`` should be cut or cheap to compute twice.
    """
    slices = max(1, math.isqrt(rows))
    sliced = df.withColumn("_slice", F.pmod(F.col(order), F.lit(slices)))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sliced.groupBy(F.col(group).alias("_group"), "_slice")
        .agg(F.sum(amount).alias("_sum"))
        .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .select("_group", F.col("_slice").alias("_slice_of"), "_base")
    )
    within = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(sums, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_slice_of")))
        .withColumn(out, F.col("_base") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("_slice", "_group", "_slice_of", "_base")
    )
