"""Vector search, ranked search and collocations against brute force on small made-up rows, odd ones included."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest

from paystar.llm import collocations, nearest_vectors, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, lang string, n long, words string, size int"


def texts(count, seed=1):
    """Made-up texts in which some words, pairs and lines stand together far too often."""
    pick = random.Random(seed)
    out = []
    for i in range(count):
        words = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(pick.randrange(80))]
        if i % 3 == 0:
            words[5:5] = ["New", "york", "city"]
        if i % 4 == 0:
            words += ["são", "paulo.", "De", "facto"] * 2
        out.append(pick.choice([" ", "  ", "\t", "\n", ", "]).join(words))
    return out


def document_rows():
    rows = [(i, t, (None, "en", "de", "en")[i % 4], 1, "x", 2) for i, t in enumerate(texts(400))]
    rows += [(500, None, "en", None, None, None), (501, "", None, 1, "", 1), (502, " .,\n", "fr", 1, "", 1), rows[3], rows[3]]
    return rows + [(None, "new york city w1", "en", 1, "", 1), (503, "new york city " * 3000, "en", 1, "", 1), (504, "ÄÖ\x00b\x85c", "und", 1, "", 1)]


def plain_collocations(rows, support, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        good = {p: a for p, a in found.items() if a >= support and len(p) > 1}
        inside = {q[i:j] for q, b in good.items() for i, j in itertools.combinations(range(len(q) + 1), 2) if j - i < len(q) and found[q[i:j]] <= b}
        ranked = []
        for p, a in good.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.mark.parametrize("shard_bytes", [10**9, 3000])
def test_collocations_match_a_plain_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    rows = document_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    got = [tuple(r) for r in collocations.collocations(docs, 20, top=50).collect()]
    want = plain_collocations(rows, 20, 50)
    assert sorted(got) == sorted(want) and len(want) > 60


def plain_search(rows, items, found):
    docs = [(i, collections.Counter(WORD.findall((t or "").translate(SMALL)))) for i, t, *_ in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total, holders = sum(n for *_, n in docs), collections.Counter(w for _, c, _ in docs for w in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(WORD.findall((text or "").translate(SMALL)))
    out = []
    for item, words in asked.items():
        scores = []
        for i, c, n in docs:
            m = 50 + 50 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if w in c)
            if score:
                scores.append((-score, i is not None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:found])]
    return out


@pytest.mark.parametrize("block, rounds", [(8192, 10_000), (20, 3)])
def test_ranked_search_matches_scoring_every_document(spark, monkeypatch, block, rounds):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", rounds)
    monkeypatch.setattr(ranked_search, "small_batches", lambda batches, _: (b.slice(i, 15) for b in batches for i in range(0, len(b), 15)))
    rows = document_rows()
    items = [(i, t) for i, t in enumerate(texts(12, seed=9))] + [(3, "new york"), (20, None), (21, "unheard of"), (None, "são paulo"), (22, "W1"), (22, "W1")]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(2)
    got = ranked_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in got), key=key) == sorted(plain_search(rows, items, 7), key=key)


def vector_rows(count, size=24, seed=3):
    """Made-up vectors in clusters of different length, with odd ones among them."""
    make = np.random.default_rng(seed)
    centres = make.normal(size=(6, size)) * 2
    rows = [(i, (centres[i % 6] * (i % 5 > 0) + make.normal(size=size) * (1 + i % 3)).tolist()) for i in range(count)]
    rows += [(count + i, rows[7][1]) for i in range(60)]
    bad = [None, [], [0.0] * size, [1.0, None] * (size // 2), [float("nan")] * size, [float("inf")] * size]
    return rows + [(9000 + i, v) for i, v in enumerate(bad)] + [(None, rows[0][1]), rows[40], rows[40], (20 * count, [1.0, 2.0])]


def plain_nearest(rows, found, query=lambda i: i % 20 == 0):
    size = max(len(v or []) for _, v in rows)
    good = {i: np.array(v + [0.0] * (size - len(v))) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:found] for q in good if query(q)}


def test_vector_search_finds_nearly_all_neighbours(spark):
    rows = vector_rows(4000)
    vectors = nearest_vectors.usable_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector").cache()
    index = nearest_vectors.build_index(vectors).cache()
    assert index.select("shard").distinct().count() > 2
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    got = collections.defaultdict(list)
    for r in nearest_vectors.search_index(index, queries).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score, r.rank))
    want = plain_nearest(rows, 20)
    assert got.keys() == want.keys()
    hits = []
    for q, best in want.items():
        assert [r for *_, r in got[q]] == list(range(1, 21))
        assert [s for _, s, _ in got[q]] == sorted((s for _, s, _ in got[q]), reverse=True)
        hits.append(sum(s >= -best[-1][0] - 1e-9 for _, s, _ in got[q]) / 20)
        if hits[-1] == 1:  # ties included
            assert [i for i, *_ in got[q]] == [i for _, i in best]
    assert np.mean(hits) > 0.97


def test_few_vectors_are_all_found(spark, tmp_path):
    rows = [(i, v) for i, (_, v) in zip((0, 5, 20, 21, 22, 23, 7), vector_rows(9))] + [(7, [0.5] * 24)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, rank long")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = collections.Counter(r.query_id for r in nearest_vectors.nearest_vectors(spark, str(tmp_path)).collect())
    assert got == {0: 6, 20: 6}


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    for query in (collocations.document_collocations, ranked_search.benchmark_matches, nearest_vectors.nearest_vectors):
        assert query(spark, str(tmp_path)).collect() == []
    items = spark.createDataFrame([(1, "new york")], "item_id long, text string")
    assert ranked_search.search_documents(docs, items).collect() == []
