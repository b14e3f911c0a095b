"""Scoring documents with a small causal self-attention language model.

The model reads words by the ids of their first and last subwords. Before each
word it attends to the words before it, to the text so far as a whole, and to the
corpus. An earlier word stands for its own repetition, the text for its words'
shares, and the corpus for its words' counts; the attention weights mix them
into the probability of the next word. All tasks train on their part of the whole corpus, and
their parameters are averaged. Texts are scored in overlapping windows, each word once.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import WORD_PATTERN, cut, id_remainder
from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Window of the model in words, and how much of it is context only.
WINDOW = 32
CONTEXT = 8

#: Subwords with parameters of their own (the most frequent ones), and width of queries and keys.
SUBWORDS = 4096
WIDTH = 8

#: Learning rates of the rounds of training, and windows in a step. Each round uses its share of every text's
#: windows, then averages the tasks' parameters; together the rounds use every window once.
RATES = (0.03,)
STEP_WINDOWS = 512

#: Windows that are computed together.
AT_ONCE = 256

#: Most words whose counts are sent to every task, the frequent ones; all others are looked up by a join.
FREQUENT_WORDS = 200_000

#: Ranks of a byte-level BPE vocabulary, looked for in the folder that TOKENIZER_DIR names.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_WORD = re.compile(WORD_PATTERN.encode())
_END = -1  # stands for the hash of the end token


def lower_words(text: str | None) -> list[str]:
    """The words of a text with A-Z in lower case."""
    return [w.decode() for w in _WORD.findall((text or "").encode("utf-8", "replace").lower())]


def _batch_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts and their hashes; for each word in turn its index; words in each text."""
    words = [lower_words(t) for t in texts]
    codes, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    hashes = pd.util.hash_array(distinct, categorize=False).view(np.int64) if len(distinct) else np.zeros(0, np.int64)
    return distinct, hashes, codes, np.array([len(w) for w in words])


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A tokenizer that splits blank-separated words, and which ids begin a word."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    begins = np.zeros(len(ranks) + 1, bool)
    begins[[i for token, i in ranks.items() if token.startswith(b" ")]] = begins[-1] = True
    return tiktoken.Encoding("words", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={}), begins


def windows_of(stream: np.ndarray, lengths: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each text, and the place of every id among the scored half of them."""
    step = WINDOW - CONTEXT
    rows = -(-lengths // step)
    offset = np.cumsum(rows * step + CONTEXT) - rows * step
    inner = np.arange(len(stream)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    padded = np.full(int((rows * step + CONTEXT).sum()), pad, np.int64)
    padded[np.repeat(offset, lengths) + inner] = stream
    row = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    start = np.repeat(offset - CONTEXT, rows) + row * step
    return padded[start[:, None] + np.arange(WINDOW)], np.repeat((np.cumsum(rows) - rows) * step, lengths) + inner


def share_before(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word its share among the words before it in the same text (0 for the first)."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((codes, text))
    new = np.r_[True, (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])]
    seen = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    times = np.empty(len(codes))
    times[order] = seen
    return times / np.maximum(1, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths))


def subword_ends(distinct: np.ndarray, vocabulary: bytes) -> np.ndarray:
    """Ids of the first and the last subword of each word, then of the end token and of padding."""
    encoding, begins = _encoding(vocabulary)
    ids = np.array(encoding.encode_ordinary(" " + " ".join(distinct)) if len(distinct) else [], np.int64)
    first = np.flatnonzero(begins[ids])
    last = np.r_[first[1:], len(ids)] - 1 if len(first) else first
    other = np.full((2, 2), SUBWORDS - 1)
    return np.vstack([np.minimum(np.stack([ids[first], ids[last]], axis=1), SUBWORDS - 2), other])


class Texts:
    """The words of several texts in windows, with what the model needs to know of each."""

    def __init__(self, texts: list[str | None], vocabulary: bytes, counts: Counts) -> None:
        distinct, hashes, codes, lengths = _batch_words(texts)
        self.hashes, self.lengths = np.r_[hashes, _END], lengths + 1
        self.codes = np.insert(codes, np.cumsum(lengths), len(distinct))  # the end token closes each text
        self.count, self.known = counts.of(self.hashes)
        self.share = np.r_[(self.count + 0.5) / counts.total, 0].astype(np.float32)
        self.ends = subword_ends(distinct, vocabulary)
        self.windows, self.place = windows_of(self.codes, self.lengths, len(distinct) + 1)
        self.before, self.used = np.zeros((2, len(self.windows), WINDOW - CONTEXT), np.float32)
        self.before.ravel()[self.place] = share_before(self.codes, self.lengths)
        self.used.ravel()[self.place] = 1


class Counts:
    """Corpus counts of the frequent words, by hash, and what all words' counts add up to with 0.5 more for each."""

    def __init__(self, words: np.ndarray, times: np.ndarray, total: float) -> None:
        order = np.argsort(words)
        self.words, self.times, self.total = words[order], times[order], total

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, and whether it is known here (0 and False for all others)."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.times[at], 0), known


class AttentionModel:
    """One masked attention layer over the corpus, the text so far, and the words before."""

    def __init__(self) -> None:
        noise = np.random.default_rng(5).normal(0, 0.1, (2, 2, SUBWORDS, WIDTH))
        self.p = {
            "query": noise[0], "key": noise[1], "slots": np.zeros((2, WIDTH)), "slot_bias": np.array([5.0, 2.0]),
            "lag": np.zeros(WINDOW), "repeat": np.ones(1),
        }
        self.p = {k: a.astype(np.float32) for k, a in self.p.items()}
        at, keys = np.arange(CONTEXT, WINDOW)[:, None], np.arange(WINDOW - 1)[None, :]
        self.distance = np.maximum(at - keys, 0)

    def forward(self, x: np.ndarray, ends: np.ndarray, share: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the scored part of windows ``x``: attention, what each attended place gives the actual word, and inner values."""
        pad, last, keys = len(ends) - 1, x[:, CONTEXT - 1 : -1], x[:, :-1]
        query, key = (self.p[n][0][ends[c, 0]] + self.p[n][1][ends[c, 1]] for n, c in (("query", last), ("key", keys)))
        again = np.zeros((*last.shape, keys.shape[1]), bool)  # the word before this place is the one before the key
        again[:, :, 1:] = x[:, None, : keys.shape[1] - 1] == last[:, :, None]
        logits = np.empty((*last.shape, 2 + keys.shape[1]), np.float32)
        logits[..., :2] = query @ self.p["slots"].T + self.p["slot_bias"]
        logits[..., 1][last == pad] = -1e9  # no text so far
        np.matmul(query, key.transpose(0, 2, 1), out=logits[..., 2:])
        logits[..., 2:] += self.p["lag"][self.distance] + self.p["repeat"] * again
        logits[..., 2:][(self.distance == 0) | (keys == pad)[:, None, :]] = -1e9
        logits -= logits.max(axis=-1, keepdims=True)
        attention = np.exp(logits, out=logits)
        attention /= attention.sum(axis=-1, keepdims=True)
        target = x[:, CONTEXT:]
        value = np.empty_like(attention)
        value[..., 0], value[..., 1], value[..., 2:] = share[target], before, keys[:, None, :] == target[:, :, None]
        return attention, value, query, key, again

    def gradient(self, texts: Texts, rows: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss on the windows ``rows`` changes with the parameters."""
        grad = {k: np.zeros(a.shape) for k, a in self.p.items()}
        for a in range(0, len(rows), AT_ONCE):
            some = rows[a : a + AT_ONCE]
            x = texts.windows[some]
            attention, value, query, key, again = self.forward(x, texts.ends, texts.share, texts.before[some])
            chance = np.einsum("nts,nts->nt", attention, value) + 1e-30
            pull = attention * (1 - value / chance[..., None]) * texts.used[some][..., None]
            slots, words = pull[..., :2], pull[..., 2:]
            grad["slots"] += np.einsum("nts,ntw->sw", slots, query)
            grad["slot_bias"] += slots.sum((0, 1))
            grad["lag"] += np.bincount(self.distance.ravel(), words.sum(0).ravel(), WINDOW)
            grad["repeat"] += words[again].sum()
            sides = ("query", x[:, CONTEXT - 1 : -1], words @ key + slots @ self.p["slots"]), ("key", x[:, :-1], words.transpose(0, 2, 1) @ query)
            for name, codes, rate in sides:
                for side in range(2):
                    ids = texts.ends[codes, side].ravel()
                    for w in range(WIDTH):
                        grad[name][side, :, w] += np.bincount(ids, rate[..., w].ravel(), SUBWORDS)
        return {k: g / max(1, texts.used[rows].sum()) for k, g in grad.items()}

    def train(self, parts: Iterator[Texts], round_: int) -> float:
        """Adam over this round's share of the windows; returns how many words were predicted."""
        random = np.random.default_rng(7)
        m, v = ({k: np.zeros(a.shape) for k, a in self.p.items()} for _ in range(2))
        step, seen = 0, 0.0
        for texts in parts:
            rows = random.permutation(np.arange(round_, len(texts.windows), len(RATES)))
            for some in np.array_split(rows, -(-len(rows) // STEP_WINDOWS) or 1):
                if not len(some):
                    continue
                step, seen = step + 1, seen + float(texts.used[some].sum())
                for k, g in self.gradient(texts, some).items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    change = (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
                    self.p[k] -= (RATES[round_] * change).astype(np.float32)
        return seen

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For each word the attention to the corpus, and the probability that comes from all else."""
        corpus, other = np.empty((2, *texts.used.shape))
        for a in range(0, len(texts.windows), AT_ONCE):
            some = slice(a, a + AT_ONCE)
            attention, value, *_ = self.forward(texts.windows[some], texts.ends, texts.share, texts.before[some])
            corpus[some] = attention[..., 0]
            other[some] = np.einsum("nts,nts->nt", attention[..., 1:], value[..., 1:])
        return corpus.ravel()[texts.place], other.ravel()[texts.place]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and its number ``n`` in all texts; each text's end counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, hashes, codes, lengths = _batch_words(batch["text"].to_pylist())
            times = np.r_[np.bincount(codes, minlength=len(hashes)), len(lengths)]
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[hashes, _END]), pa.array(times)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sum_parameters(a: tuple[float, dict], b: tuple[float, dict]) -> tuple[float, dict]:
    return a[0] + b[0], {k: x + b[1][k] for k, x in a[1].items()}


def train_model(docs: DataFrame, vocabulary: bytes, counts: Counts) -> AttentionModel:
    """Train on every text of ``docs``, each task on its own, and average the parameters after each round."""
    model = AttentionModel()
    for round_ in range(len(RATES)):
        shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary, counts))

        def follow(batches: Iterator[pa.RecordBatch], round_: int = round_, shared=shared) -> Iterator[pa.RecordBatch]:
            start, vocabulary, counts = shared.value
            own = AttentionModel()
            own.p = {k: a.copy() for k, a in start.p.items()}
            seen = own.train((Texts(b["text"].to_pylist(), vocabulary, counts) for b in small_batches(batches, "text")), round_)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([pickle.dumps(own.p)])], names=["seen", "p"])

        def weighted(r) -> tuple[float, dict]:
            return r.seen, {k: r.seen * a.astype(float) for k, a in pickle.loads(r.p).items()}

        trained = docs.select("text").mapInArrow(follow, "seen double, p binary").rdd.map(weighted)
        seen, total = trained.treeAggregate((0.0, {k: np.zeros(a.shape) for k, a in model.p.items()}), _sum_parameters, _sum_parameters, depth=3)
        if seen:
            model.p = {k: (a / seen).astype(np.float32) for k, a in total.items()}
    return model


def score_documents(docs: DataFrame, training: DataFrame, vocabulary: bytes) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by what ``training`` (the same columns) teaches.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``, both log10 probabilities; the end of a text is a token.
    """
    counted = cut(word_counts(training))
    size = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count("*").alias("distinct")).first()
    level = F.floor(8 * F.log2(F.col("n").cast("double")))
    levels = counted.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    within = [r.level for r, words in zip(levels, np.cumsum([r.words for r in levels])) if words <= FREQUENT_WORDS]
    frequent = counted.where(level >= (within[-1] if within else 10**6)).toArrow()
    total = size["all"] + 0.5 * (size["distinct"] + 1)
    counts = Counts(frequent["word"].to_numpy(), frequent["n"].to_numpy(), total)
    shared = docs.sparkSession.sparkContext.broadcast((train_model(training, vocabulary, counts), vocabulary, counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary, counts = shared.value
        for batch in small_batches(batches, "text"):
            texts = Texts(batch["text"].to_pylist(), vocabulary, counts)
            corpus, other = model.score(texts)
            # Words unknown here are left out, and added once the join has found their counts.
            rare = ~texts.known[texts.codes]
            share = (texts.count[texts.codes] + 0.5) / counts.total
            starts = np.cumsum(texts.lengths) - texts.lengths
            base, full = (np.add.reduceat(np.where(rare, 0, np.log10(p + 1e-300)), starts) for p in (share, corpus * share + other))
            left = pa.StructArray.from_arrays(
                [pa.array(texts.hashes[texts.codes[rare]]), pa.array(corpus[rare]), pa.array(other[rare])], names=["word", "corpus", "other"])
            n_rare = np.add.reduceat(rare.astype(np.int64), starts)
            rare_words = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n_rare)].astype(np.int32), left)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts.lengths), pa.array(n_rare), pa.array(base), pa.array(full), rare_words],
                names=["doc_id", "n_tokens", "n_rare", "base", "full", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = cut(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_rare long, base double, full double, rare array<struct<word: long, corpus: double, other: double>>"))
    scored = scored.withColumn("_at", F.monotonically_increasing_id())
    share = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(total))
    rare = scored.select("_at", F.inline("rare")).join(counted, "word", "left").groupBy(F.col("_at").alias("_rare_at")).agg(
        F.count("n").alias("known"), F.sum(F.log10(share)).alias("rare_base"), F.sum(F.log10(F.col("corpus") * share + F.col("other") + 1e-300)).alias("rare_full"))
    zero = F.lit(0.0)
    return scored.drop("rare").join(rare, F.col("_at") == F.col("_rare_at"), "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(size["all"]).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("full") + F.coalesce("rare_full", zero)).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them.

    Documents whose id has crc32 modulo 5 equal to 1 are held out. NULL texts are
    scored as empty ones, which consist of the end token; repeated rows repeat; an
    empty table gives no rows.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        vocabulary = file.read()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    scores = score_documents(docs, docs.where(~held_out), vocabulary)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
