"""Language identification in two steps: the language family, then the language within it.

Both steps use one-versus-one linear support vector machines on hashed character
trigrams. They are fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import id_remainder
from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Families of related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "finnic": "et fi",
    "indic": "bn gu hi mr ne pa sa si ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tk tr tt ug uz",
}

#: Labelled documents used for fitting, at most (about).
TRAINING_DOCUMENTS = 6_000

#: Hashed trigram features, passes of the solver and its regularisation.
FEATURES = 2048
STEPS = 150
PENALTY = 1e-4

#: The answer for texts without letters.
UNDETERMINED = "und"


def trigram_features(text: str) -> np.ndarray:
    """Square roots of hashed trigram shares, a vector of length 1 (or 0 for a text without letters)."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((hashed * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else counts.astype(np.float32)


def fit_svm(x: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss, by accelerated gradient descent; classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * (2 + PENALTY))
    for step in range(STEPS):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (-2 * (weight * sign * slack) @ x + 2 * PENALTY * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


class Machines:
    """One-versus-one machines between classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        fitted = []
        for a, b in self.pairs:
            of = (labels == self.classes[a]) | (labels == self.classes[b])
            fitted.append(fit_svm(x[of], np.where(labels[of] == self.classes[a], 1, -1).astype(np.float32)))
        self.weights = np.array([w for w, _ in fitted], np.float32).reshape(-1, x.shape[1])
        self.bias = np.array([b for _, b in fitted], np.float32)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most, by margins where tied, and its mean confidence over its pairs."""
        chance = 1 / (1 + np.exp(-4 * (x @ self.weights.T + self.bias)))
        sure = np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            sure[:, a] += chance[:, k] + (chance[:, k] > 0.5)
            sure[:, b] += 1 - chance[:, k] + (chance[:, k] <= 0.5)
        best = sure.argmax(axis=1)
        rivals = max(1, len(self.classes) - 1)
        wins = np.zeros(len(x)) if self.pairs else np.ones(len(x))
        for k, (a, b) in enumerate(self.pairs):
            wins += np.where(best == a, chance[:, k], 0) + np.where(best == b, 1 - chance[:, k], 0)
        return best, wins / rivals


def family_of(lang: str) -> str:
    """The family of a language code, or the code itself."""
    return next((name for name, codes in FAMILIES.items() if lang.lower()[:2] in codes.split() and len(lang) <= 5), lang)


class LanguageModel:
    """Families first, then the languages of each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray) -> None:
        families = np.array([family_of(x) for x in langs], dtype=object)
        self.families = Machines(x, families)
        self.languages = [Machines(x[families == f], langs[families == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, score = self.families.predict(x)
        names = np.full(len(x), "", dtype=object)
        for k, machines in enumerate(self.languages):
            at = np.flatnonzero(family == k)
            if len(at):
                best, sure = machines.predict(x[at])
                names[at] = np.array(machines.classes, dtype=object)[best]
                score[at] = score[at] * sure
        return names.tolist(), score


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        x = np.concatenate([trigram_features(t) for t in batch["text"].to_pylist()])
        offsets = np.arange(0, len(x) + 1, FEATURES, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.ListArray.from_arrays(offsets, pa.array(x))], names=["lang", "x"])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``), or on about TRAINING_DOCUMENTS of them if there are more."""
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    count = usable.count()
    if not count:
        return None
    if count > TRAINING_DOCUMENTS:
        usable = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)) < TRAINING_DOCUMENTS)
    rows = usable.mapInArrow(_features, "lang string, x array<float>").toArrow()
    order = np.argsort(rows["lang"].to_numpy(), kind="stable")
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return LanguageModel(x[order], rows["lang"].to_numpy()[order])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document (``doc_id``, ``text``)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            at = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
            if model and at:
                names, scores[at] = model.predict(np.stack([trigram_features(texts[i]) for i in at]))
                for i, name in zip(at, names):
                    langs[i] = name
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    Documents whose id has crc32 modulo 4 equal to 2 are held out. Texts that
    are NULL or have no letter are ``und`` with score 0, as is everything when no
    document has a known language; repeated rows repeat.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    predicted = predict_languages(docs, train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
