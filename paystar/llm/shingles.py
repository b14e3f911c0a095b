"""Hashed word shingles of many texts at once, for tasks that work on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from paystar.llm.common import WORD_PATTERN

_WORD = re.compile(WORD_PATTERN)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Characters of text handled together; bounds a task's memory for any row length but one row's own.
CHARS_AT_ONCE = 4_000_000


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about CHARS_AT_ONCE of text, or one row."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // CHARS_AT_ONCE
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(a, b - a)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles, in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = [_WORD.findall(t.lower()) if t else [] for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets, start = [], 0
    for end in ends:
        if end - start >= size:
            sets.append(np.unique(rolled[start : end - size + 1]))
        elif end > start:
            one = np.uint64(end - start)
            for h in hashes[start:end]:
                one = np.uint64((int(one) * int(_STEP) + int(h)) % 2**64)
            sets.append(mix(np.array([one], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets
