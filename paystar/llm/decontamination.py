"""Finding benchmark items in documents.

Windows as long as a benchmark item get a few independent SimHash fingerprints.
Each is cut into one block more than bits may differ, so two within the radius agree
on a whole block, and a join on blocks finds them all. An exact similarity on
weighted word shingles then decides. Windows are laid only where one of the
item's shingles stands, since without a common shingle the similarity is 0.
Items shorter than a shingle are found where all their words stand in a row.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut, row_key
from paystar.tables import read_table

#: Words in a shingle and the least weighted similarity of a leak.
SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Weight of an item's shingle that other items hold too, such as a common instruction.
SHARED_WEIGHT = 0.5

#: Bits in which the fingerprints of an item and a window may differ, and the number of fingerprints.
#: One in nine copies with a similarity just above SIMILARITY lies outside the radius of one fingerprint,
#: about one in 700 outside that of all three.
RADIUS = 12
FINGERPRINTS = 3

#: With items of this many words or more, every second shingle of a document is enough to hit a leak.
SPARSE_FROM = 8

#: Scripts written without blanks between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def plain_words(text: Column) -> Column:
    """Letters and digits of a text as lower-case words, without punctuation; each letter of unspaced scripts is a word."""
    word = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[{UNSPACED}]\p{{M}}*"
    return F.regexp_extract_all(F.lower(text), F.lit(word), F.lit(0))


def shingle_hashes(words: str, step: int = 1) -> Column:
    """Hashes of the shingles that start at every ``step``-th word of an array column."""
    return F.expr(
        f"""case when size({words}) >= {SHINGLE_WORDS}
        then transform(sequence(1, size({words}) - {SHINGLE_WORDS - 1}, {step}), i -> xxhash64(slice({words}, i, {SHINGLE_WORDS})))
        else cast(array() as array<bigint>) end"""
    )


def fingerprints(words: str) -> Column:
    """64-bit SimHashes: each bit is the majority of that bit over the words' hashes."""
    return F.expr(
        f"""transform(sequence(1, {FINGERPRINTS}), seed -> aggregate(array(transform({words}, w -> xxhash64(w, seed))), 0L, (none, hashes) ->
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            cast(2 * aggregate(hashes, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1L as int)) > size(hashes) as bigint), b))))"""
    )


def _blocks(bits: str) -> Column:
    """The RADIUS + 1 blocks of each fingerprint: ``seed`` (its position), ``own`` (all its bits), ``block`` and ``value``."""
    ends = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = (
        f"named_struct('seed', seed, 'own', own, 'block', {i}, 'value', shiftrightunsigned(own, {a}) & {(1 << (b - a)) - 1}L)"
        for i, (a, b) in enumerate(zip(ends, ends[1:]))
    )
    return F.inline(F.expr(f"flatten(transform({bits}, (own, seed) -> array({', '.join(parts)})))"))


def _short_leaks(keyed: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where all words of an item shorter than a shingle stand in a row; None if there is no such item."""
    lengths = [r.length for r in items.select("length").distinct().collect()]
    if not lengths:
        return None
    runs = ", ".join(
        f"if(size(words) >= {n}, transform(sequence(1, size(words) - {n - 1}), i -> struct(i - 1 AS first_word, xxhash64(slice(words, i, {n})) AS run)), array())"
        for n in lengths
    )
    placed = keyed.select("doc_id", "_row", plain_words(F.col("text")).alias("words")).select("doc_id", "_row", F.expr(f"inline(concat({runs}))"))
    items = items.select("item_id", F.xxhash64("words").alias("run"), F.col("length").alias("n_words"))
    met = placed.join(broadcast_if_small(items), "run").groupBy("doc_id", "_row", "item_id", "n_words").agg(F.min("first_word").alias("first_word"))
    return met.select("doc_id", "_row", "item_id", F.lit(1.0).alias("similarity"), "first_word", "n_words")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``_row``, ``item_id``, ``similarity``, ``first_word`` and
    ``n_words`` of the best window of each document and item.
    """
    keyed = docs.select("doc_id", row_key(docs["doc_id"], docs["text"]).alias("_row"), "text")
    items = benchmark.select("item_id", plain_words(benchmark["text"]).alias("words")).where(F.size("words") > 0)
    items = items.withColumns({"length": F.size("words"), "shingles": shingle_hashes("words")})
    items = cut(items.withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]))
    short = _short_leaks(keyed, items.where(F.col("length") < SHINGLE_WORDS))
    items = items.where(F.col("length") >= SHINGLE_WORDS)
    places = items.select("item", "length", F.posexplode("shingles").alias("offset", "shingle"))
    holders = places.groupBy("shingle").agg(F.countDistinct("item").alias("n"))
    weighted = (
        places.select("item", "shingle").distinct().join(holders, "shingle")
        .groupBy("item").agg(F.collect_list(F.struct("shingle", F.when(F.col("n") > 1, SHARED_WEIGHT).otherwise(1.0).alias("weight"))).alias("weighted"))
    )
    items = cut(items.join(weighted, "item").withColumn("bits", fingerprints("words")).drop("words", "shingles"))
    places = cut(places.select("shingle", "offset", "length").distinct())
    shortest = items.agg(F.min("length")).first()[0] or SPARSE_FROM
    step = 2 if shortest >= SPARSE_FROM else 1

    # Where an item's shingle stands in a document, lay the window that the item would fill.
    hits = keyed.select("_row", plain_words(F.col("text")).alias("words")).select(
        "_row", F.posexplode(shingle_hashes("words", step)).alias("at", "shingle")
    )
    starts = hits.join(broadcast_if_small(places), "shingle").select(
        F.col("_row").alias("_hit"), (F.col("at") * step - F.col("offset")).alias("start"), "length"
    )
    starts = cut(starts.distinct())
    found = keyed.join(broadcast_if_small(starts), F.col("_row") == F.col("_hit")).select(
        "doc_id", "_row", "start", "length", plain_words(F.col("text")).alias("words")
    )
    inside = F.expr("slice(words, greatest(start, 0) + 1, length + least(start, 0))")
    windows = cut(found.withColumn("words", inside).withColumn("window", F.xxhash64("words", "length")))

    # Equal windows of many documents are compared once.
    distinct = windows.groupBy("window").agg(F.first("length").alias("length"), F.first("words").alias("words"))
    distinct = cut(distinct.select("window", "length", shingle_hashes("words").alias("shingles"), fingerprints("words").alias("bits")))
    left = distinct.select("window", "length", _blocks("bits"))
    right = items.select("item", "length", _blocks("bits")).withColumnRenamed("own", "item_bits")
    near = left.join(right, ["length", "seed", "block", "value"]).where(F.bit_count(F.col("own").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    pairs = near.select("window", "item").distinct().join(distinct.drop("bits", "length"), "window").join(items.drop("bits", "length"), "item")
    total = "aggregate(weighted, 0D, (s, x) -> s + x.weight)"
    common = "aggregate(weighted, 0D, (s, x) -> s + if(array_contains(shingles, x.shingle), x.weight, 0D))"
    others = "size(array_except(shingles, transform(weighted, x -> x.shingle)))"
    leaks = cut(
        pairs.withColumn("similarity", F.expr(f"{common} / ({total} + {others})"))
        .where(F.col("similarity") >= SIMILARITY).select("window", "item_id", "similarity")
    )
    best = F.max_by(F.struct("similarity", F.greatest("start", F.lit(0)).alias("first_word"), F.size("words").alias("n_words")),
                    F.struct("similarity", -F.col("start")))
    found = windows.join(broadcast_if_small(leaks), "window").groupBy("doc_id", "_row", "item_id").agg(best.alias("best"))
    found = found.select("doc_id", "_row", "item_id", "best.*")
    return found if short is None else found.unionByName(short)


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that each document contains, with similarity and place.

    Documents without a leak have no row, as have NULL and empty texts; repeated
    rows are reported once; empty tables give no rows.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return benchmark_leaks(docs, read_table(spark, base_dir, "benchmark")).drop("_row")


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item of SHINGLE_WORDS words or more.

    Shorter items, such as a one-word answer, also stand in documents that have nothing to do
    with the benchmark, so :func:`benchmark_leaks` reports them but they remove nothing here.
    NULL and empty texts stay, and repeated rows stay or go together.
    """
    long = benchmark.where(F.size(plain_words(benchmark["text"])) >= SHINGLE_WORDS)
    leaked = cut(benchmark_leaks(docs.select("doc_id", "text"), long).select(F.col("_row").alias("_leaked")).distinct())
    key = row_key(docs["doc_id"], docs["text"])
    return docs.join(broadcast_if_small(leaked), key == leaked["_leaked"], "left_anti")
