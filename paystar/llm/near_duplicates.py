"""Near-duplicate documents by a Jaccard join on word shingles.

Candidates come from a chosen-path join: sets of shingles are split again and
again by the value of a sampled min-hash, so that similar sets keep meeting while
others part. Buckets that are small, or have been split to the full depth, are
compared in full, and the whole is repeated until the target recall. Groups of
candidates are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut, cut_and_pack, row_key
from paystar.llm.shingles import mix, shingle_sets, small_batches
from paystar.operators.graph import connected_components
from paystar.tables import read_table

#: Words in a shingle and the least Jaccard similarity of near duplicates.
SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Share of the pairs at exactly SIMILARITY that the repeated runs must find.
TARGET_RECALL = 0.99

#: Min-hashes per set, and how far below SIMILARITY their estimate may fall (three standard errors).
HASHES = 64
MARGIN = 0.15

#: A bucket of at most this many sets is compared as it is; a larger one is split further, DEPTH times in all.
BUCKET = 64
DEPTH = 5

#: Sets compared with each other in one task step.
BLOCK = 256


def runs_for(recall: float, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs of the join after which a pair of this similarity has met with probability ``recall``.

    At each split a set goes by one sampled hash, and by a second one with
    probability 1 / similarity - 1, so similar pairs meet about once on average.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - similarity * meet) * (1 - (1 / similarity - 1) * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(batch["text"].to_pylist(), SHINGLE_WORDS)
        ends = np.cumsum([max(1, len(s)) for s in sets])
        flat = np.concatenate([s if len(s) else np.zeros(1, np.uint64) for s in sets])
        starts = np.r_[0, ends[:-1]]
        lows = [np.minimum.reduceat((flat * seed) >> np.uint64(32), starts).astype(np.uint32) for seed in seeds]
        signature = np.stack(lows, axis=1).view(np.int32).ravel()
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], batch["_row"],
                pa.array(np.add.reduceat(mix(flat), starts).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(signature) + 1, HASHES, dtype=np.int32), pa.array(signature)),
            ],
            names=["doc_id", "_row", "set_id", "signature"],
        )


def _children(path: Column, signature: Column) -> Column:
    """The buckets below ``path`` that a set goes to: all sets of the path sample the same hashes."""
    def child(salt: int) -> Column:
        at = F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(HASHES)).cast("int")
        return F.xxhash64(path, at, signature[at])

    also = F.pmod(F.xxhash64(path, F.lit(2)), F.lit(1_000_000)) < int(1_000_000 * (1 / SIMILARITY - 1))
    return F.when(also, F.array_distinct(F.array(child(0), child(1)))).otherwise(F.array(child(0)))


def _blocks(members: DataFrame, sizes: DataFrame, group: str, item: str) -> DataFrame:
    """Cut groups into blocks and give every pair of blocks a ``_pair`` of its own.

    ``sizes`` has ``group`` and ``n``. A group of up to BLOCK items has one pair,
    its only block with itself; any two items of a larger group meet in one pair at least.
    """
    count = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(item), count).cast("int")
    return (
        members.join(sizes, group).withColumn("_block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("_pair", F.struct(group, F.least("_block", "_other").alias("x"), F.greatest("_block", "_other").alias("y")))
        .drop("n", "_other", group)
    )


def _stars(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its connected component."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            found = np.zeros(len(linked), bool)
            found[i], fresh = True, np.array([i])
            while len(fresh):
                reached = linked[fresh].any(axis=0) & ~found
                found |= reached
                fresh = np.flatnonzero(reached)
            label[found] = i
    return label


def _candidate_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Estimate similarities within each bucket and link every set to the first of its component."""
    least = math.ceil(similarity * HASHES)
    for batch in batches:
        a, b = [], []
        for members in batch["members"]:
            ids = np.asarray(members.values.field("set_id"))
            signature = np.asarray(members.values.field("signature").flatten()).reshape(len(ids), HASHES)
            equal = np.zeros((len(ids), len(ids)), np.uint8)
            for k in range(HASHES):
                equal += signature[:, k, None] == signature[None, :, k]
            label = _stars(equal >= least)
            moved = label != np.arange(len(ids))
            a.append(ids[moved])
            b.append(ids[label[moved]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (a, b)], names=["a", "b"]
        )


def _leaf_blocks(split: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs of blocks as in :func:`_blocks`, in which sets ``known`` to belong together need not meet.

    If all but a block's worth of a bucket's sets are known as one group (``main``, with ``most`` of
    the ``n`` sets), these stay in their own block, and only the others go to every block.
    """
    count = F.ceil(F.col("n") / BLOCK).cast("int")
    own, few = F.pmod(F.xxhash64("set_id"), count).cast("int"), F.col("n") - F.col("most") <= BLOCK
    stays = few & (F.col("known") == F.col("main"))
    met = split.join(sizes, "path").withColumn("_own", own).withColumn(
        "_met", F.explode(F.when(stays, F.array(own)).otherwise(F.sequence(F.lit(0), count - 1)))
    )
    x, y = (F.when(few, F.col("_met")).otherwise(f("_own", "_met")) for f in (F.least, F.greatest))
    return met.select("set_id", F.struct("path", x.alias("x"), y.alias("y")).alias("_pair"))


def _in_large_buckets(members: DataFrame, large: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Each set in each of its ``large`` buckets: the buckets' ``centre``, whether it seems ``close`` to it, and the ``leaves`` below.

    All further splits are worked out here, row by row, so that no level of them has to be joined and stored by itself.
    """
    leaves = F.array("path")
    for _ in range(DEPTH - 1):
        leaves = F.flatten(F.transform(leaves, lambda path: _children(path, F.col("signature"))))
    equal = F.size(F.filter(F.zip_with("signature", "_signature", lambda x, y: x == y), lambda e: e))
    centres = sets.join(broadcast_if_small(large.select("centre").distinct()), F.col("set_id") == F.col("centre"))
    centres = broadcast_if_small(cut(centres.select("centre", F.col("signature").alias("_signature"))))
    met = members.select("set_id", "path").join(broadcast_if_small(large.select("path", "centre")), "path").join(sets, "set_id")
    return cut_and_pack(met.join(centres, "centre").select("set_id", "centre", (equal >= math.ceil(similarity * HASHES)).alias("close"), leaves.alias("leaves")))


def _known_groups(links: DataFrame) -> DataFrame:
    """One group (``a``, ``group``) for each linked set: the least centre within two links of its own ones."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    around = links.join(least, "a").groupBy("b").agg(F.min("least").alias("least"))
    return links.join(around, "b").groupBy("a").agg(F.min("least").alias("group"))


def candidate_groups(sets: DataFrame, similarity: float = SIMILARITY - MARGIN) -> DataFrame:
    """Groups (``node``, ``label``) of sets that seem to be similar, by the repeated chosen-path join.

    ``sets``: cut rows of distinct ``set_id`` with their ``signature``, by which ``similarity`` is estimated.
    Large groups of near copies are found first, by comparing the sets of each large bucket with
    one of them. These buckets are then split to the full depth at once, and sets that are known
    as one group need not meet there, so that the work grows with the size of such a group and not with its square.
    """
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_for(TARGET_RECALL)).cast("long")))
    members = sets.select("set_id", "signature", runs.alias("path"))
    members = members.select("set_id", F.explode(_children(F.col("path"), F.col("signature"))).alias("path"))
    sizes = cut_and_pack(members.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("centre")).where("n > 1"))
    ready = broadcast_if_small(sizes.where(F.col("n") <= BUCKET).select("path", "n"))
    buckets, links = _blocks(members, ready, "path", "set_id").select("set_id", "_pair"), None
    large = sizes.where(F.col("n") > BUCKET)
    if large.head(1):
        met = _in_large_buckets(members, large, sets, similarity)
        links = met.where("close").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
        met = met.join(_known_groups(links), F.col("set_id") == F.col("a"), "left")
        split = cut_and_pack(met.select("set_id", F.coalesce("group", "set_id").alias("known"), F.explode("leaves").alias("path")))
        sizes = split.groupBy("path", "known").agg(F.count("*").alias("c")).groupBy("path")
        sizes = sizes.agg(F.sum("c").alias("n"), F.max("c").alias("most"), F.max_by("known", "c").alias("main"))
        buckets = buckets.unionByName(_leaf_blocks(split, broadcast_if_small(cut_and_pack(sizes.where("most < n")))))
    buckets = (
        buckets.join(sets, "set_id").groupBy("_pair")
        .agg(F.collect_list(F.struct("set_id", "signature")).alias("members")).select("members")
    )
    found = buckets.mapInArrow(lambda batches: _candidate_links(batches, similarity), "a long, b long")
    return connected_components(found if links is None else found.unionByName(links))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(batch["text"].to_pylist(), SHINGLE_WORDS)
        offsets = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["set_id"], pa.ListArray.from_arrays(offsets, pa.array(flat))], names=["set_id", "shingles"]
        )


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each pair of blocks; count links by the copies at their other end."""
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], []]
        for pair, members in zip(batch["_pair"], batch["members"]):
            ids = np.asarray(members.values.field("set_id"))
            copies = np.asarray(members.values.field("copies"))
            block = np.asarray(members.values.field("_block"))
            shingles = members.values.field("shingles")
            lengths = np.asarray(pa.compute.list_value_length(shingles))
            _, code, seen = np.unique(np.asarray(shingles.flatten()), return_inverse=True, return_counts=True)
            shared = seen[code] > 1
            column = (np.cumsum(seen > 1) - 1)[code[shared]]
            row = np.repeat(np.arange(len(ids)), lengths)[shared]
            common = np.zeros((len(ids), len(ids)), np.float32)
            order = np.argsort(column, kind="stable")
            column, row = column[order], row[order]
            for start in range(0, int((seen > 1).sum()), 8192):
                a, b = np.searchsorted(column, (start, start + 8192))
                has = np.zeros((len(ids), 8192), np.float32)
                has[row[a:b], column[a:b] - start] = 1
                common += has @ has.T
            union = lengths[:, None] + lengths[None, :] - common
            linked = common >= SIMILARITY * union - 1e-3
            np.fill_diagonal(linked, False)
            if pair["x"].as_py() != pair["y"].as_py():  # pairs within a block count in the block's own pair
                linked &= block[:, None] != block[None, :]
            label = _stars(linked)
            for to, values in zip(out, (ids, ids[label], linked @ copies)):
                to.append(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in out], names=["a", "b", "links"]
        )


def _signed_sets(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with the signatures of their shingles, and each distinct set of shingles."""
    kind = keyed.schema["doc_id"].dataType.simpleString()
    rows = cut(keyed.mapInArrow(_signatures, f"doc_id {kind}, _row long, set_id long, signature array<int>"))
    return rows, cut_and_pack(rows.groupBy("set_id").agg(F.first("signature").alias("signature"), F.count("*").alias("copies"), F.min("_row").alias("sample")))


def alike_documents(keyed: DataFrame) -> DataFrame:
    """``_row`` and ``class`` of documents (``doc_id``, ``_row``, ``text``), by estimated similarity only.

    That tells large groups of near copies, whose members are linked in many ways,
    from different documents, and needs no text twice. A single pair may be missed.
    """
    rows, sets = _signed_sets(keyed)
    groups = candidate_groups(sets.select("set_id", "signature"), SIMILARITY - 1 / HASHES)
    return rows.join(groups, F.col("set_id") == F.col("node"), "left").select("_row", F.coalesce("label", "set_id").alias("class"))


def duplicate_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Near-duplicate classes of ``docs`` (``doc_id``, ``text``).

    Returns the documents (``doc_id``, ``_row``, ``set_id``) and, for every set of
    shingles that has copies or links, ``set_id``, ``class`` and ``n_links``: how
    many other documents have a similarity of at least SIMILARITY. Documents with
    equal sets, such as all texts without words, are copies.
    """
    keyed = docs.select("doc_id", row_key(docs["doc_id"], docs["text"]).alias("_row"), "text")
    rows, sets = _signed_sets(keyed)
    groups = cut_and_pack(candidate_groups(sets.select("set_id", "signature")))

    # One text of each candidate set is read again for the exact comparison.
    members = cut_and_pack(groups.join(sets.drop("signature"), F.col("node") == F.col("set_id")).select("set_id", "copies", "sample", F.col("label").alias("group")))
    texts = keyed.join(broadcast_if_small(members.select("sample", "set_id")), F.col("_row") == F.col("sample"))
    with_sets = cut(texts.select("set_id", "text").mapInArrow(_with_sets, "set_id long, shingles array<long>"))
    with_sets = with_sets.dropDuplicates(["set_id"])
    sizes = members.groupBy("group").agg(F.count("*").alias("n"))
    blocks = _blocks(members.drop("sample"), sizes, "group", "set_id").join(with_sets, "set_id")
    compared = cut_and_pack(
        blocks.groupBy("_pair").agg(F.collect_list(F.struct("set_id", "copies", "_block", "shingles")).alias("members"))
        .mapInArrow(_exact_links, "a long, b long, links long")
    )
    labels = connected_components(compared.select("a", "b"))
    links = compared.groupBy("a").agg(F.sum("links").alias("links"))
    linked = labels.join(links, F.col("node") == F.col("a")).select(F.col("node").alias("_linked"), "label", "links").where("links > 0")
    classes = sets.join(linked, F.col("set_id") == F.col("_linked"), "left").where("links > 0 or copies > 1").select(
        "set_id", F.coalesce("label", "set_id").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return rows.drop("signature"), cut(classes)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links.

    ``class_id`` is the smallest document id of the class (NULL only if none has
    an id); it tells classes apart as far as ids tell texts apart. NULL and empty texts are copies of each other; repeated rows count as
    documents of their own; an empty table gives no rows.
    """
    rows, classes = duplicate_classes(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    member = rows.join(broadcast_if_small(classes), "set_id", "left")
    firsts = member.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    return member.join(broadcast_if_small(cut(firsts)), "class", "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id."""
    rows, classes = duplicate_classes(docs.select("doc_id", "text"))
    member = rows.join(broadcast_if_small(classes), "set_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("x"), "doc_id", "_row")).alias("keep")
    keepers = cut(member.groupBy("class").agg(first).select("class", F.col("keep._row").alias("keep")))
    marked = member.join(broadcast_if_small(keepers), "class").groupBy("_row").agg(
        F.max(F.col("_row") == F.col("keep")).alias("_kept"), F.count("*").alias("_times")
    )
    marked = cut(marked.where("not _kept or _times > 1").withColumnRenamed("_row", "_marked"))
    key = row_key(docs["doc_id"], docs["text"])
    found = docs.select(F.struct("*").alias("_doc"), key.alias("_row")).join(
        broadcast_if_small(marked), F.col("_row") == F.col("_marked"), "left"
    )
    single = found.where("_marked is null").select("_doc.*")
    repeated = found.where("_kept").groupBy("_row").agg(F.first("_doc").alias("_doc")).select("_doc.*")
    return single.unionByName(repeated)
