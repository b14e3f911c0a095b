"""Collocations: phrases whose words stand together more often than their parts suggest.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks, and
into words at blanks. Counts are per language. Phrases are found by partitioning:
each shard of the texts is mined completely, at a support lowered to its share of
the language, and then every phrase that the shards' counts allow to be frequent
is counted exactly in all texts. Words and pairs are mined first: in a large corpus
a shard's share is so small that one occurrence is enough to be reported there, and
only the pairs that may be frequent keep the longer phrases few.

NULL and empty texts hold no words; a NULL language counts as ``und``. Repeated rows
count as often as they stand there, empty tables give no rows, and other columns
are ignored. A text of any length is mined whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut
from paystar.llm.shingles import mix
from paystar.tables import read_table

#: Bytes of text mined together as one shard; one longer text is a shard by itself.
SHARD_BYTES = 16_000_000
#: Occurrences from which on a shard reports a phrase at the latest. More would hardly shorten the
#: reports, but let many phrases through that turn out to be rare when they are counted.
LOCAL_SUPPORT = 2
#: Bits of the filter that carries the candidates to the counting tasks (16 million bytes at any corpus size).
FILTER_BITS = 1 << 27

_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)

MINED_SCHEMA = "lang string, phrase_hash long, gain long, words long"
COUNTED_SCHEMA = "lang string, phrase string, size int, n long"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """The texts of each language in shards of about SHARD_BYTES, with the language's bytes in all documents.

    What is left at the end joins the last shard if it is less than half a shard.
    """
    texts, ready, totals, held = defaultdict(list), {}, {}, 0
    for batch in batches:
        for lang, text, total in zip(*(batch[c].to_pylist() for c in ("lang", "text", "total"))):
            texts[lang].append(text)
            totals[lang] = total
            held += len(text)
            if held >= SHARD_BYTES:
                yield from ((k, v, totals[k]) for k, v in ready.items())
                ready, texts, held = texts, defaultdict(list), 0
    if 2 * held < SHARD_BYTES:
        for lang, rest in texts.items():
            ready[lang] = ready.get(lang, []) + rest
        texts = {}
    for part in (ready, texts):
        yield from ((k, v, totals[k]) for k, v in part.items())


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every word of the texts as a number (-1 between two pieces), and the words by number."""
    pieces = b"\n".join(texts).translate(_CLEAN).replace(b"\n", b" \n ").split(b" ")
    codes, words = pd.factorize(np.array(pieces, dtype=object))
    breaks = np.array([w == b"\n" for w in words], bool)
    codes = codes[np.array([w != b"" for w in words], bool)[codes]]
    return np.where(breaks[codes], -1, codes), words


def _phrases(lang: str, codes: np.ndarray, words: np.ndarray, longest: int, keep: Callable) -> Iterator[tuple]:
    """Phrases of 1 to ``longest`` words that ``keep(size, hashes, counts)`` accepts, by size: size, hashes, counts, a place of each.

    A phrase is only looked at where both phrases that it has without its last and
    without its first word were kept.
    """
    at = np.flatnonzero(codes >= 0)
    seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)[0]
    hashes = np.zeros(len(codes), np.uint64)
    hashes[at] = pd.util.hash_array(words, categorize=False)[codes[at]]
    single, rolled, group = hashes, mix(hashes + seed), codes
    for size in range(1, longest + 1):
        if not len(at):
            return
        number, _ = pd.factorize(group[at])
        counts = np.bincount(number)
        place = np.zeros(len(counts), np.int64)
        place[number] = at
        kept = keep(size, rolled[place], counts)
        yield size, rolled[place[kept]], counts[kept], place[kept]
        now = np.full(len(codes), -1)
        now[at] = np.where(kept[number], number, -1)
        after = np.append(now[1:], -1)
        at = np.flatnonzero((now >= 0) & (after >= 0))
        group = now * len(counts) + after
        rolled[at] = mix(rolled[at] * _STEP + single[at + size])


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, set where ``phrase_hash`` falls. Its size doesn't depend on the number of phrases."""
    bit = F.pmod("phrase_hash", F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    parts = hashes.groupBy(F.floor(bit / 64).alias("part")).agg(F.bit_or(mask).alias("mask")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[parts["part"].to_numpy()] = parts["mask"].to_numpy()
    return out.view(np.uint64)


def _among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(FILTER_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def mine_shards(texts: DataFrame, support: int, sizes: range, shorter: DataFrame | None = None) -> DataFrame:
    """Phrases of the given sizes that may be frequent (``phrase_hash``), and each language's number of words.

    A shard with a share s of its language's text reports phrases from t = ceil(s *
    ``support``) occurrences on, or from LOCAL_SUPPORT if that is less. A phrase that it leaves out has at most t - 1 there, so
    counts reported by some shards plus t - 1 for each other shard are the most that
    a phrase can have. Phrases are built from ``shorter`` ones that may be frequent.
    """
    known = texts.sparkSession.sparkContext.broadcast(_bit_filter(shorter) if shorter else None)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard, total in _shards(batches):
            codes, words = _words(shard)
            least = min(LOCAL_SUPPORT, max(1, -(-support * sum(map(len, shard)) // max(1, total))))

            def keep(size: int, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
                return counts >= least if size in sizes else _among(hashes, known.value)

            for size, hashes, counts, _ in _phrases(lang, codes, words, sizes[-1], keep):
                if size in sizes:
                    columns = [pa.repeat(lang, len(counts)), pa.array(hashes.view(np.int64)), pa.array(counts - (least - 1))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(counts), pa.int64())], ["lang", "phrase_hash", "gain", "words"])
            row = {"lang": lang, "phrase_hash": None, "gain": least - 1, "words": int((codes >= 0).sum())}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("lang", pa.string()), *((c, pa.int64()) for c in list(row)[1:])]))

    return texts.mapInArrow(mine, MINED_SCHEMA)


def possible_phrases(mined: DataFrame, support: int) -> tuple[DataFrame, DataFrame]:
    """The hashes that the shards' reports allow to have ``support`` occurrences, and the words of each language."""
    mined = cut(mined)
    langs = cut(mined.where("phrase_hash IS NULL").groupBy("lang").agg(F.sum("words").alias("words"), F.sum("gain").alias("slack")))
    reported = mined.where("phrase_hash IS NOT NULL").groupBy("lang", "phrase_hash").agg(F.sum("gain").alias("gain"))
    possible = reported.join(broadcast_if_small(langs), "lang").where(F.col("gain") + F.col("slack") >= support)
    return cut(possible.select("phrase_hash")), langs.select("lang", "words")


def count_phrases(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """Exact counts of all phrases whose hash is among the candidates' (and of a few others that share their bit)."""
    wanted = texts.sparkSession.sparkContext.broadcast(_bit_filter(candidates))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard, _ in _shards(batches):
            codes, words = _words(shard)
            for size, _, counts, places in _phrases(lang, codes, words, longest, lambda _, hashes, __: _among(hashes, wanted.value)):
                phrases = pa.array([b" ".join(words[codes[p : p + size]]) for p in places], pa.binary()).cast(pa.string())
                columns = [pa.repeat(lang, len(phrases)), phrases, pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(count, COUNTED_SCHEMA).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words (3 or more) with at least ``support`` occurrences in their language.

    Returns them (``lang``, ``phrase``, ``size``, ``n``) and the number of words of each language (``lang``, ``words``).
    """
    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(lang.alias("lang"), text.alias("text"))
    totals = texts.groupBy(F.col("lang").alias("of")).agg(F.sum(F.octet_length("text")).alias("total"))
    texts = texts.join(broadcast_if_small(cut(totals)), F.col("lang") == F.col("of")).drop("of")
    short, langs = possible_phrases(mine_shards(texts, support, range(1, 3)), support)
    long, _ = possible_phrases(mine_shards(texts, support, range(3, longest + 1), short), support)
    return cut(count_phrases(texts, short.unionByName(long), longest).where(F.col("n") >= support)), langs


def _part(first: Column, size: Column) -> Column:
    """``size`` words of ``_words`` from place ``first`` (counted from 1), joined by blanks."""
    return F.array_join(F.slice("_words", first, size), " ")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language by how firmly their words belong together.

    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` has the
    score floor(1000 * a * n / (l * r)), n being all words of its language; its
    weakest cut counts, of equal ones the first. Phrases that only occur inside one
    longer frequent phrase are left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n``, ``score``; equal scores by more occurrences, then by phrase.
    """
    frequent, langs = frequent_phrases(docs, support, longest)
    several = frequent.where("size > 1").withColumn("_words", F.split("phrase", " ", -1))
    longer = several.where("size > 2").select(
        "lang", F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase"), F.col("n").alias("inside")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    own = several.join(longer, ["lang", "phrase"], "left").where("inside IS NULL OR inside < n")
    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    parts = frequent.select("lang", "phrase", "n")
    cuts = cuts.join(parts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"])
    cuts = cuts.join(parts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"])
    cuts = cuts.join(broadcast_if_small(langs).withColumnRenamed("words", "n"), "lang")
    wide = "decimal(19,0)"
    score = F.expr(f"(1000BD * cast(a AS {wide}) * cast(n AS {wide})) div (cast(l AS {wide}) * cast(r AS {wide}))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the ``documents`` table."""
    return collocations(read_table(spark, base_dir, "documents"))
