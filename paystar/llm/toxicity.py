"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon of toxic words and word beginnings is learned from labelled
documents. Other features are how close its words stand to a second-person
pronoun, and the rates of capitals, punctuation and disguised words. Isotonic
regression turns the trees' margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import broadcast_if_small, cut, id_remainder
from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Labelled documents used for fitting, at most (about).
TRAINING_DOCUMENTS = 20_000

#: Most entries of the lexicon, and the least log odds of an entry, taken two standard errors low.
LEXICON_SIZE = 5_000
LEXICON_ODDS = 1.5

#: Word beginnings that are entries beside whole words, by length.
STEMS = (4, 5, 6)

#: The lexicon is learned once without each fold, so that no document is fitted on its own entries.
FOLDS = 4

#: Scores from this on are toxic.
TOXIC_FROM = 0.7

#: Second-person pronouns of widespread languages.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti tus usted "
    "ustedes vosotros você voi lei".split()
)

#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")

FEATURES = ("strongest", "density", "hits", "near_you", "capitals", "punctuation", "disguised", "length")

_TOKEN = re.compile(r"[^\W_]+(?:[@$!*0-9]+[^\W_]+)*")
_DISGUISED = re.compile(r"[^\W\d_][@$!*0-9]+[^\W\d_]")


def entries(word: str) -> set[str]:
    """The lexicon entries that a lower-case word may match: itself and its beginnings, marked by '-'."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) > n)}


def tokens(text: str) -> list[str]:
    """Lower-case words with disguised letters restored."""
    return [w.translate(DISGUISES).replace("*", "") if not w.isalpha() else w for w in _TOKEN.findall(text.lower())]


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES for a text."""
    text = text or ""
    words = tokens(text)
    known: dict[str, float] = {}
    for w in set(words):
        strength = max((lexicon[e] for e in entries(w) if e in lexicon), default=0.0)
        if strength:
            known[w] = strength
    at = [i for i, w in enumerate(words) if w in known]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 4) : i + 5]) for i in at)
    letters = max(1, sum(map(str.isalpha, text)))
    return [
        max(known.values(), default=0.0), 100 * len(at) / max(1, len(words)), float(len(at)), near / max(1, len(at)),
        sum(map(str.isupper, text)) / letters, sum(map(text.count, "!?")) / letters,
        len(_DISGUISED.findall(text)) / max(1, len(words)), float(np.log1p(len(words))),
    ]


def _entry_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        for text, toxic, fold in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "fold"))):
            found = sorted({e for w in set(tokens(text or "")) if len(w) > 2 for e in entries(w)})
            n = len(found)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * n, pa.int32()), pa.array([fold] * n, pa.int32())], names=["entry", "toxic", "fold"])


def learn_lexicons(labelled: DataFrame) -> list[dict[str, float]]:
    """Lexicons from ``labelled`` (``text``, ``toxic``, ``fold``): without each fold in turn, and at last from all."""
    sizes = {(r.fold, r.toxic): r.n for r in labelled.groupBy("fold", "toxic").agg(F.count("*").alias("n")).collect()}
    counts = [F.sum(((F.col("toxic") == y) & (F.col("fold") == f)).cast("int")).alias(f"n{y}_{f}") for y in (0, 1) for f in range(FOLDS)]
    found = labelled.mapInArrow(_entry_rows, "entry string, toxic int, fold int").groupBy("entry").agg(*counts)
    toxic, clean = (sum(F.col(f"n{y}_{f}") for f in range(FOLDS)) for y in (1, 0))
    total = {y: sum(n for (_, t), n in sizes.items() if t == y) for y in (0, 1)}
    odds = F.log((toxic + 0.5) / (total[1] + 1)) - F.log((clean + 0.5) / (total[0] + 1))
    strength = odds - 2 * F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    best = found.where(toxic > 2).where(strength > 0.5 * LEXICON_ODDS).orderBy(strength.desc(), "entry").limit(LEXICON_SIZE).toPandas()
    lexicons = []
    for out in [*range(FOLDS), None]:
        folds = [f for f in range(FOLDS) if f != out]
        t, c = (best[[f"n{y}_{f}" for f in folds]].sum(axis=1).to_numpy() for y in (1, 0))
        all_t, all_c = (sum(sizes.get((f, y), 0) for f in folds) for y in (1, 0))
        odds = np.log((t + 0.5) / (all_t + 1)) - np.log((c + 0.5) / (all_c + 1))
        low = odds - 2 * np.sqrt(1 / (t + 0.5) + 1 / (c + 0.5))
        lexicons.append({e: float(s) for e, s in zip(best["entry"], low) if s >= LEXICON_ODDS})
    return lexicons


def _feature_rows(lexicons: list[dict[str, float]], kept: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values = [features(t, lexicons[f]) for t, f in zip(batch["text"].to_pylist(), batch["fold"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(values, pa.list_(pa.float64()))], names=[*kept, "x"])

    return rows


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of ``docs`` (``doc_id``, ``text``).

    Fits on ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1), or on about
    TRAINING_DOCUMENTS of them. If they don't hold both labels, every score is
    the share of toxic ones (0 if there are none).
    """
    usable = labelled.where("toxic in (0, 1)")
    count = usable.count()
    if count > TRAINING_DOCUMENTS:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(count)) < TRAINING_DOCUMENTS)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "text"), F.lit(FOLDS)).cast("int")
    sample = cut(usable.select("text", F.col("toxic").cast("int").alias("toxic"), fold.alias("fold")))
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    kind = docs.schema["doc_id"].dataType.simpleString()
    if rate in (0.0, 1.0):
        return docs.select("doc_id", F.lit(rate).alias("score"), F.lit(int(rate >= TOXIC_FROM)).alias("predicted"))

    lexicons = learn_lexicons(sample)
    rows = sample.mapInArrow(_feature_rows(lexicons, ["toxic"]), "toxic int, x array<double>")
    rows = cut(rows.coalesce(sample.sparkSession.sparkContext.defaultParallelism).select(
        F.col("toxic").cast("double").alias("label"), array_to_vector("x").alias("features"), F.rand(7).alias("part")))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("part < 0.7"))
    margin = vector_to_array("rawPrediction")[1]
    seen = trees.transform(rows.where("part >= 0.7")).select("label", margin.alias("margin"))
    calibrated = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(seen)

    scored = docs.select("doc_id", "text", F.lit(FOLDS).alias("fold")).mapInArrow(
        _feature_rows(lexicons, ["doc_id"]), f"doc_id {kind}, x array<double>")
    scored = trees.transform(scored.select("doc_id", array_to_vector("x").alias("features"))).select("doc_id", margin.alias("margin"))
    return calibrated.transform(scored).select("doc_id", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them.

    Documents whose id has crc32 modulo 3 equal to 1 are held out. NULL and empty
    texts are scored like any text without a toxic word; repeated rows repeat; an
    empty table gives no rows.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labels = read_table(spark, base_dir, "labels").where("doc_id is not null and toxic is not null").where(~held_out)
    labels = cut(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    scores = toxicity_scores(docs, docs.join(broadcast_if_small(labels), "doc_id"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
