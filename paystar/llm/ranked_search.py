"""Ranked search: the documents that match the words of a text best, without scoring them all.

Documents are indexed in blocks, as posting lists of the words that are asked for.
Before a block is searched, pairs of words that are asked for together have their
lists intersected, which gives the most that both can add to one document. That
is often far below the sum of what each can add alone, so that MaxScore passes
over more documents, and whole blocks, once enough good ones are known. No
document that belongs in the result is passed over.

NULL texts and texts without a word match nothing; a document without an id is
returned with a NULL id, before others of its score. Each repeated row is a
document. Queries with the same id are one query with the words of all. Empty
tables give no rows, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import cut
from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Most documents in a block of the index.
BLOCK_DOCUMENTS = 8192
#: Queries searched for together; more are searched in several rounds over the documents.
QUERIES_AT_ONCE = 10_000

#: ASCII characters that end a word become blanks; A to Z become small letters.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX_SCHEMA = "ids array<long>, lengths array<long>, words array<int>, sizes array<int>, places array<int>, counts array<int>"
FOUND_SCHEMA = "query int, doc_id long, score long"
_NO_ID = np.iinfo(np.int64).min


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and all characters beyond ASCII."""
    return text.translate(_CLEAN).split() if text else []


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Posting lists of the ``vocabulary`` in blocks of documents.

    A block lists its documents with their numbers of words, then for each word in
    it how many documents hold it, which ones (by place), and how often.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, lengths, found = known.value, [], [], []

        def block() -> pa.RecordBatch:
            place, word, count = (np.concatenate(c) if c else np.zeros(0, int) for c in zip(*found)) if found else [np.zeros(0, int)] * 3
            order = np.lexsort((place, word))
            words, sizes = np.unique(word, return_counts=True)
            long, short = [pa.array(v, pa.int64()) for v in (ids, lengths)], [words, sizes, place[order], count[order]]
            lists = [pa.ListArray.from_arrays([0, len(v)], v) for v in long + [pa.array(v, pa.int32()) for v in short]]
            return pa.RecordBatch.from_arrays(lists, ["ids", "lengths", "words", "sizes", "places", "counts"])

        for batch in small_batches(batches, "text"):
            texts = [words_of(t) for t in batch["text"].to_pylist()]
            size = np.array([len(t) for t in texts])
            word = np.fromiter((number.get(w, -1) for w in chain.from_iterable(texts)), np.int64, size.sum())
            text = np.repeat(np.cumsum(size > 0) - 1 + len(ids), size)
            pairs, count = np.unique((text * len(number) + word)[word >= 0], return_counts=True)
            found.append((pairs // max(1, len(number)), pairs % max(1, len(number)), count))
            ids += [i for i, n in zip(batch["doc_id"].to_pylist(), size) if n]
            lengths += size[size > 0].tolist()
            if len(ids) >= BLOCK_DOCUMENTS:
                yield block()
                ids, lengths, found = [], [], []
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(index, INDEX_SCHEMA)


def _pairs(words: list[int], weights: np.ndarray) -> list[tuple[int, int]]:
    """A query's words in pairs of similar weight; the last one may stand alone, paired with itself."""
    words = sorted(words, key=lambda w: (weights[w], w))
    return [(words[i], words[min(i + 1, len(words) - 1)]) for i in range(0, len(words), 2)]


class _Block:
    """One block of the index with what each word adds to each document."""

    def __init__(self, batch: pa.RecordBatch, row: int, weights: np.ndarray, documents: int, words: int) -> None:
        ids, *rest = (batch[c][row].values for c in ("ids", "lengths", "words", "sizes", "places", "counts"))
        self.ids = ids.fill_null(_NO_ID).to_numpy()
        lengths, present, sizes, places, counts = (v.to_numpy().astype(np.int64) for v in rest)
        lengths, back = np.unique(lengths, return_inverse=True)
        norm = np.array([50 + 50 * int(n) * documents // words for n in lengths], np.int64)[back]
        weight = np.repeat(weights[present], sizes)
        added = weight * (1_000_000_000 * counts // (1000 * counts + 20 * norm[places]))
        ends = np.cumsum(sizes)[:-1]
        self.lists = dict(zip(present.tolist(), zip(np.split(places, ends), np.split(added, ends))))
        self.scratch = np.zeros(len(self.ids), np.int64)

    def most(self, pair: tuple[int, int]) -> int:
        """The most that a pair of words adds to one document, from the documents with both and with either."""
        one, other = (self.lists.get(w) for w in pair)
        if one is None or other is None or pair[0] == pair[1]:
            return int(max((x[1].max() for x in (one, other) if x), default=0))
        self.scratch[one[0]] = one[1]
        joint = (self.scratch[other[0]] + other[1]).max()
        self.scratch[one[0]] = 0
        return int(max(joint, one[1].max()))

    def search(self, pairs: list[tuple[int, int]], most: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of at least ``least``, with the documents' ids. ``most`` says what each pair can add."""
        order = np.argsort(most, kind="stable")
        reach = np.cumsum(most[order])  # the most that a document gets from the first pairs
        weak = int(np.searchsorted(reach, least))  # pairs that can't lift a document to ``least`` by themselves
        if weak == len(order):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        total = np.zeros(len(self.ids), np.int64)
        for i in order[weak:]:
            for word in set(pairs[i]):
                if word in self.lists:
                    places, added = self.lists[word]
                    total[places] += added
        rest = reach[weak - 1] if weak else 0
        left = np.flatnonzero(total + rest >= least)
        total = total[left]
        for j in range(weak - 1, -1, -1):
            for word in set(pairs[order[j]]):
                if word in self.lists and len(left):
                    places, added = self.lists[word]
                    at = np.minimum(np.searchsorted(places, left), len(places) - 1)
                    total += np.where(places[at] == left, added[at], 0)
            fits = total + (reach[j - 1] if j else 0) >= least
            left, total = left[fits], total[fits]
        return total, self.ids[left]


def _search_round(docs: DataFrame, queries: list[list[bytes]], found: int) -> DataFrame:
    """``query`` (place in ``queries``), ``doc_id``, ``score``: the best documents of each part of the index."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for q in queries for w in q}))}
    index = cut(index_documents(docs, vocabulary))
    documents, words = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    holders = index.select(F.explode(F.arrays_zip("words", "sizes")).alias("w")).groupBy("w.words").agg(F.sum("w.sizes").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[holders["words"].to_numpy()] = holders["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * int(n) + 1))) for n in frequency], np.int64)
    asked = [_pairs([vocabulary[w] for w in q], weights) for q in queries]
    pairs = {p: i for i, p in enumerate(sorted({p for q in asked for p in q}))}
    places = [np.array([pairs[p] for p in q], int) for q in asked]
    shared = docs.sparkSession.sparkContext.broadcast((weights, asked, list(pairs), places))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked, pairs, places = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for block in (_Block(batch, row, weights, documents, words) for batch in batches for row in range(len(batch))):
            most = np.array([block.most(p) for p in pairs], np.int64)
            for i, query in enumerate(asked):
                score, doc_id = best[i]
                more, ids = block.search(query, most[places[i]], int(score[-1]) if len(score) == found else 1)
                if len(more):
                    score, doc_id = np.concatenate([score, more]), np.concatenate([doc_id, ids])
                    order = np.lexsort((doc_id, -score))[:found]
                    best[i] = score[order], doc_id[order]
        for i, (score, doc_id) in enumerate(best):
            if len(score):
                doc_id = pa.array(doc_id, mask=doc_id == _NO_ID)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), i), pa.int32()), doc_id, pa.array(score)], ["query", "doc_id", "score"])

    return index.mapInArrow(search, FOUND_SCHEMA)


def search_documents(docs: DataFrame, queries: DataFrame, found: int = 50) -> DataFrame:
    """The ``found`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    A word that d of N documents hold weighs floor(1000 * ln((2N + 2) / (2d + 1))), and
    counts more the more often it stands in a document, and less in long documents. Returns
    ``item_id``, ``rank``, ``doc_id``, ``score``; equal scores by ascending id. Documents
    without any of a query's words are not returned.
    """
    queries = cut(queries.select("item_id", F.col("text").cast("binary").alias("text")))
    rounds = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    parts = []
    for r in range(rounds):
        words: dict = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == r).collect():
            words.setdefault(item_id, set()).update(words_of(text))
        asked = {i: sorted(w) for i, w in words.items() if w}
        names = docs.sparkSession.createDataFrame(list(enumerate(asked)), queries.select(F.lit(0).alias("query"), "item_id").schema)
        parts.append(_search_round(docs, list(asked.values()), found).join(F.broadcast(names), "query"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= found).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each item of the ``benchmark`` table best."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
