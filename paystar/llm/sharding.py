"""Packing documents into shards of equal bytes, words and rows.

Documents with equal texts form a group and stay together. Groups are placed by
vector bin packing: the heaviest first, each where the dot product of its
(bytes, words, rows) with the shard's residual capacity is highest. Light groups
are first gathered into a fixed number of bundles, so that the packing problem
is as small for any number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import cut, row_key, running_total, word_count
from paystar.tables import read_table

#: Shards of the ready-made job.
SHARDS = 40

#: Bytes that a document takes besides its text.
ROW_OVERHEAD = 16

#: Bundles of light groups for each power of two of the document size.
BUNDLES = 1024

#: A group above one shard's fair share is cut into pieces of this part of a share.
PIECES_PER_SHARD = 8


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (0 for NULL) and the fixed overhead of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (rows of ``items`` are vectors of loads)."""
    total = items.sum(axis=0)
    scaled = items / np.where(total > 0, total, 1) * shards
    residual = np.ones((shards, items.shape[1]))
    placed = np.zeros(len(items), dtype=np.int64)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        placed[i] = best = int(np.argmax(residual @ scaled[i]))
        residual[best] -= scaled[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``docs`` has ``_bytes``, ``_words``, ``_text_hash`` and ``_row`` (a long that
    tells rows apart), which are dropped. It is read several times: cut it, or
    keep it cheap to compute. Only a group larger than a whole shard is split.
    """
    spark = docs.sparkSession
    loads = [F.sum("_bytes").alias("bytes"), F.sum("_words").alias("words"), F.count("*").alias("rows")]
    total = docs.agg(*loads).first()
    if not total.rows:
        return docs.select(*_kept(docs), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    over = " or ".join(f"{c} * {shards} > {getattr(total, c)}" for c in ("bytes", "words", "rows") if getattr(total, c))
    # At most `shards` groups can exceed a shard's share of each load.
    large = docs.groupBy("_text_hash").agg(*loads).where(over).collect()
    share = {c: max(getattr(total, c), 1) / shards for c in ("bytes", "words", "rows")}
    pieces = [
        (r._text_hash, i, int(np.ceil(PIECES_PER_SHARD * max(getattr(r, c) / share[c] for c in share))))
        for i, r in enumerate(large)
    ]
    split = spark.createDataFrame(pieces, "_large_hash long, _large long, _pieces int")

    size_class = F.floor(F.log2(F.col("_bytes").cast("double"))).cast("long")
    bundle = size_class * BUNDLES + F.pmod(F.xxhash64("_text_hash"), F.lit(BUNDLES))
    piece = -1 - F.col("_large") * 1_000_000 - F.pmod(F.xxhash64("_row"), F.col("_pieces"))
    units = docs.join(F.broadcast(split), F.col("_text_hash") == F.col("_large_hash"), "left").withColumn(
        "_unit", F.when(F.col("_large").isNull(), bundle).otherwise(piece)
    )
    packed = units.groupBy("_unit").agg(*loads).orderBy("_unit").toPandas()
    placed = pack(packed[["bytes", "words", "rows"]].to_numpy(dtype=float), shards)
    where = spark.createDataFrame(
        list(zip(packed["_unit"].tolist(), placed.tolist())), "_placed_unit long, shard int"
    )
    sharded = units.join(F.broadcast(where), F.col("_unit") == F.col("_placed_unit")).withColumn("_one", F.lit(1).cast("long"))
    counted = running_total(sharded.withColumn("_order", F.xxhash64("_row")), "shard", "_order", "_one", "slot", total.rows)
    return counted.select(*_kept(docs), "shard", "slot")


def _kept(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns if c not in ("_bytes", "_words", "_text_hash", "_row")]


def _with_loads(docs: DataFrame) -> DataFrame:
    text = docs["text"]
    return docs.withColumns({
        "_bytes": text_bytes(text), "_words": word_count(text),
        "_text_hash": F.xxhash64(F.coalesce(text, F.lit(""))), "_row": row_key(docs["doc_id"], text),
    })


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes.

    A NULL text counts as an empty one; repeated rows are separate documents of
    one group; an empty table gives no rows.
    """
    docs = read_table(spark, base_dir, "documents")
    rows = cut(_with_loads(docs.select("doc_id", "text")).select(
        "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.col("_bytes").alias("size"), "_bytes", "_words", "_text_hash", "_row",
    ))
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with all its columns and the ``shard`` and ``slot`` of each row.

    Columns of these two names are replaced. A NULL text counts as an empty one; repeated
    rows are separate documents; an empty table gives no rows. To write one folder per
    shard, use ``.write.partitionBy("shard")``.
    """
    whole = docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c not in ("shard", "slot")]).alias("doc"))
    return assign_shards(_with_loads(whole).drop("doc_id", "text"), shards).select("doc.*", "shard", "slot")
