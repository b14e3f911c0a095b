"""Removing passages that documents repeat, by a suffix array over their lines.

Every line has an id, and a document is a sequence of ids. Prefix doubling ranks
all suffixes by their first 1, 2, 4, ... lines: the rank for 2n lines follows
from the rank of the first n and of the n after them. Suffixes with the same rank
form an interval with a longest common prefix of at least that length. A passage
of any length is told by the ranks of the power of two it starts and ends with.
Of each passage with enough words, the first copy stays. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut, row_key, word_count
from paystar.tables import read_table

#: Least words of a passage whose later copies are removed.
PASSAGE_WORDS = 50


def _ranked(suffixes: DataFrame, columns: list[str], rank: str) -> DataFrame:
    """Add ``rank``: the place of ``columns`` in the order of their distinct values (with gaps)."""
    values = cut(suffixes.groupBy(*columns).agg(F.count("*").alias("_n")).orderBy(*columns).select(
        *[F.col(c).alias(f"_{c}") for c in columns], F.monotonically_increasing_id().alias(rank)))
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    together = equal[0]
    for e in equal[1:]:
        together = together & e
    return suffixes.join(broadcast_if_small(values), together).drop(*[f"_{c}" for c in columns])


def repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) in later copies of passages of at least ``words`` words.

    Returns ``_row`` and ``position`` (from 0). Lines are equal if they are so
    without the white space around them; those without words are skipped, so they
    neither part passages nor count. The first copy is that of the smallest id.
    """
    keyed = docs.select("doc_id", row_key(docs["doc_id"], docs["text"]).alias("_row"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = keyed.select("doc_id", "_row", "position", F.xxhash64(F.regexp_replace("line", r"^\s+|\s+$", "")).alias("line"), word_count(F.col("line")).alias("words"))
    lines = cut(lines.where("words > 0"))

    # Only lines that occur twice can be part of a repeated passage; unbroken stretches of them are kept.
    twice = cut(lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line"))
    in_document = Window.partitionBy("_row").orderBy("position")
    counted = lines.dropDuplicates(["_row", "position"]).withColumn("nth", F.row_number().over(in_document))
    repeated = counted.join(broadcast_if_small(twice), "line")
    stretch = F.col("nth") - F.row_number().over(in_document)
    suffixes = cut(_ranked(repeated.withColumn("stretch", stretch), ["line"], "rank0").drop("line"))

    in_stretch = Window.partitionBy("_row", "stretch").orderBy("nth")
    levels = max(1, math.ceil(math.log2(words)))  # each line has a word, so no passage to tell apart is longer
    longest = suffixes.groupBy("_row", "stretch").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    levels = min(levels, max(0, int(longest).bit_length() - 1))
    for k in range(levels):
        after = suffixes.withColumn("next", F.lead(f"rank{k}", 2**k).over(in_stretch))
        suffixes = cut(_ranked(after, [f"rank{k}", "next"], f"rank{k + 1}").drop("next"))

    # The shortest passages with enough words that start, and that end, at each line cover all longer ones.
    ranks = F.array(*[F.col(f"rank{k}") for k in range(levels + 1)])
    reach = 2 ** (levels + 1)
    ahead = in_stretch.rowsBetween(0, reach - 1)
    behind = in_stretch.rowsBetween(-(reach - 1), 0)
    needed = f"""aggregate(near, named_struct('n', 0, 'sum', 0L), (s, w) ->
        if(s.sum >= {words}, s, named_struct('n', s.n + 1, 'sum', s.sum + w)), s -> if(s.sum >= {words}, s.n, null))"""
    own = suffixes.select("doc_id", "_row", "stretch", "nth", "position", ranks.alias("ranks"),
                          F.collect_list("words").over(ahead).alias("near"), F.collect_list("words").over(behind).alias("back"))
    own = own.withColumn("down", F.expr(needed)).withColumn("near", F.reverse("back")).withColumn("up", F.expr(needed)).drop("near", "back")
    spans = cut(own.select("*", F.explode(F.array_distinct(F.array(
        F.struct(F.col("nth").alias("first"), F.col("down").alias("n")),
        F.struct((F.col("nth") - F.col("up") + 1).alias("first"), F.col("up").alias("n"))))).alias("p")
    ).where("p.n is not null").select("doc_id", "_row", "stretch", "p.first", "p.n").distinct())
    power = F.floor(F.log2(F.col("n").cast("double"))).cast("int")
    starts = own.select(F.col("_row").alias("r"), F.col("nth").alias("at"), "ranks")
    ends = own.select(F.col("_row").alias("r2"), F.col("nth").alias("at2"), F.col("ranks").alias("ranks2"))
    named = (
        spans.withColumn("power", power)
        .join(starts, (F.col("_row") == F.col("r")) & (F.col("first") == F.col("at")))
        .join(ends, (F.col("_row") == F.col("r2")) & (F.col("first") + F.col("n") - F.expr("cast(pow(2, power) as int)") == F.col("at2")))
        .select("doc_id", "_row", "first", "n", F.col("ranks")[F.col("power")].alias("head"), F.col("ranks2")[F.col("power")].alias("tail"))
    )
    named = cut(named)
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "first")
    original = named.groupBy("n", "head", "tail").agg(F.min(place).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    later = named.join(broadcast_if_small(cut(original)), ["n", "head", "tail"]).where(place != F.col("original"))
    covered = later.select("_row", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("nth")).distinct()
    return covered.join(suffixes.select("_row", "nth", "position"), ["_row", "nth"]).select("_row", "position")


def drop_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with ``text`` without later copies of passages, and ``removed_lines``: their numbers, from 0."""
    gone = repeated_lines(docs.select("doc_id", "text"), words).groupBy(F.col("_row").alias("_cut")).agg(F.sort_array(F.collect_set("position")).alias("_gone"))
    found = docs.drop("removed_lines").withColumn("_row", row_key(docs["doc_id"], docs["text"])).join(
        broadcast_if_small(cut(gone)), F.col("_row") == F.col("_cut"), "left")
    left = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_gone, i)), '\\n')")
    return found.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left)).withColumn(
        "removed_lines", F.coalesce("_gone", F.array().cast("array<int>"))).drop("_row", "_cut", "_gone")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text freed of repeated passages, and the numbers of the removed lines.

    NULL texts stay NULL; rows with equal id and text count as one document and
    are cut alike; an empty table gives no rows.
    """
    return drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
