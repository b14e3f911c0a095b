"""Quality rules: text measures, and lines that too many documents of a host share.

Menus, notices and other boilerplate are lines that recur across a host's
documents. Such lines are removed, and a document that has little left without
them is rejected. Copies and near copies of one document don't make its lines
boilerplate: a line counts once for each class of near duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.common import WORD_PATTERN, broadcast_if_small, cut, row_key
from paystar.llm.near_duplicates import alike_documents
from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Base rules: fewest words, window of repeated words, and their largest share in percent.
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

#: A line is boilerplate on more documents of a host than both of these.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.01

#: A document is depleted if less than this share of its words stands on other lines.
MIN_LEFT = 0.3

_WORD = re.compile(WORD_PATTERN)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "document long, lines array<struct<line: long, words: long>>"
)


def normal_line(line: str) -> str:
    """A line or text in lower case with single blanks."""
    return " ".join(line.lower().split())


def text_profile(text: str | None) -> dict:
    """Word, symbol and repetition counts of a text, its lines' hashes and its own."""
    text = text or ""
    words = _WORD.findall(text)
    # Spark fixes the seed of hash() for all its Python workers.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    seen: set[str] = set()
    repeated_lines, lines = 0, []
    for line in text.split("\n"):
        count = len(_WORD.findall(line))
        if count:
            repeated_lines += line in seen
            seen.add(line)
            lines.append({"line": hash(normal_line(line)), "words": count})
    repeated_words = 0
    if len(words) > WINDOW:
        n = len(words) - WINDOW + 1
        rolled = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            rolled = rolled * _STEP + hashes[k : k + n]
        order = np.argsort(rolled, kind="stable")
        equal = rolled[order[1:]] == rolled[order[:-1]]
        if equal.any():
            twice = np.zeros(n, bool)
            twice[order[1:][equal]] = twice[order[:-1][equal]] = True
            covers = np.zeros(len(words) + 1, np.int64)
            np.add.at(covers, np.flatnonzero(twice), 1)
            np.add.at(covers, np.flatnonzero(twice) + WINDOW, -1)
            repeated_words = int((np.cumsum(covers) > 0).sum())
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words,
        "document": hash(normal_line(text)), "lines": lines,
    }


def _profiles(kept: list[str], schema: pa.Schema):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = pa.Table.from_pylist([text_profile(t) for t in batch["text"].to_pylist()], schema).combine_chunks()
            columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in found.columns]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=[*kept, *schema.names])

    return profile


def _on_different_documents(hits: DataFrame, keyed: DataFrame) -> DataFrame:
    """Those ``hits`` of common lines whose line is also common if near copies count as one document."""
    touched = cut(hits.select("_row").distinct()).withColumnRenamed("_row", "_hit")
    texts = keyed.join(broadcast_if_small(touched), F.col("_row") == F.col("_hit"), "left_semi")
    members = alike_documents(texts.select("doc_id", "_row", "text")).withColumnRenamed("_row", "_member")
    lines = hits.join(members.distinct(), F.col("_row") == F.col("_member")).select("_host", "line", "documents", "class").distinct()
    enough = (F.col("n") > LINE_DOCUMENTS) & (F.col("n") > LINE_SHARE * F.col("documents"))
    common = lines.groupBy("_host", "line", "documents").agg(F.count("*").alias("n")).where(enough).select("_host", "line")
    return hits.join(broadcast_if_small(cut(common)), ["_host", "line"])


def judge(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge ``docs`` (``doc_id``, ``text``, ``host``).

    Returns one row per document with its measures, ``_row``, ``base_failed``,
    ``removed_words`` and ``kept``; and the removed lines by ``_row``.
    """
    long, lines = pa.int64(), pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "document"]
    schema = pa.schema([*((n, long) for n in names), ("lines", lines)])
    host = F.coalesce(F.concat(F.lit("="), docs["host"]), F.lit(""))
    keyed = docs.select("doc_id", row_key(docs["doc_id"], docs["text"]).alias("_row"), host.alias("_host"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = cut(keyed.mapInArrow(_profiles(["doc_id", "_row", "_host"], schema), f"doc_id {kind}, _row long, _host string, {_PROFILE}"))
    rows = rows.withColumn("_at", F.monotonically_increasing_id())

    exploded = rows.select("_at", "_row", "_host", "document", F.explode("lines").alias("l")).select("*", "l.*").drop("l")
    spread = exploded.select("_host", "line", "document").distinct().groupBy("_host", "line").agg(F.count("*").alias("n"))
    sizes = rows.select(F.col("_host").alias("_of"), "document").distinct().groupBy("_of").agg(F.count("*").alias("documents"))
    common = spread.where(F.col("n") > LINE_DOCUMENTS).join(sizes, F.col("_host") == F.col("_of"))
    common = cut(common.where(F.col("n") > LINE_SHARE * F.col("documents")).select("_host", "line", "documents"))
    hits = exploded.join(broadcast_if_small(common), ["_host", "line"])
    if common.head(1):
        hits = _on_different_documents(hits, keyed)
    removed = hits.groupBy(F.col("_at").alias("_hit")).agg(F.sum("words").alias("removed"))

    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = rows.join(removed, F.col("_at") == F.col("_hit"), "left").withColumn("removed_words", F.coalesce("removed", F.lit(0)))
    depleted = F.col("n_words") - F.col("removed_words") < MIN_LEFT * F.col("n_words")
    judged = judged.withColumn("base_failed", base_failed).withColumn("kept", ~(base_failed | depleted))
    return judged.drop("lines", "document", "_at", "_hit", "removed", "_host"), hits.select("_row", "line")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document; its source is its host.

    NULL and empty texts have no words and fail the base rules; documents without
    a source form a host of their own; repeated rows are judged alike; an empty
    table gives no rows.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.col("source").alias("host"))
    judged, _ = judge(docs)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


@F.pandas_udf(T.StringType())
def _without_lines(text, lines):
    def clean(t, drop):
        if drop is None or t is None:
            return t
        gone = set(drop)
        return "\n".join(x for x in t.split("\n") if hash(normal_line(x)) not in gone)

    return text.combine(lines, clean)


def clean_documents(docs: DataFrame, host: Column | None = None) -> DataFrame:
    """``docs`` without rejected documents and without boilerplate lines; ``n_chars`` follows the text.

    NULL and empty texts have no words and are rejected; repeated rows stay or go together;
    other columns, whatever their names, pass unchanged; an empty table gives no rows.
    """
    named = docs.select("doc_id", "text", (docs["source"] if host is None else host).alias("host"))
    judged, hits = judge(named)
    lines = hits.groupBy("_row").agg(F.collect_set("line").alias("lines"))
    verdicts = judged.groupBy("_row").agg(F.max("kept").alias("kept")).join(lines, "_row", "left")
    verdicts = cut(verdicts.where("not kept or lines is not null").withColumnRenamed("_row", "judged"))
    whole = docs.select(row_key(docs["doc_id"], docs["text"]).alias("row"), F.struct("*").alias("doc"))
    found = whole.join(broadcast_if_small(verdicts), F.col("row") == F.col("judged"), "left").where("kept is null or kept")
    found = found.withColumn("text", _without_lines("doc.text", "lines"))
    cleaned = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(F.when(F.col("lines").isNull(), F.col("doc")).otherwise(cleaned).alias("doc")).select("doc.*")
