"""Web pages with unusual markup, and groups of near copies in the quality rules and the whole pipeline."""

import random
import time

import pytest

import corpus_pipeline
from paystar.llm import html_text, near_duplicates, quality

LONG = "One long paragraph of an article, made up for this test, which says the same thing over and over. " * 4


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><p>{}</p></body></html>",
    "<head><title>T</title><p>{}</p>",
    '<body><div class="layout has-sidebar"><p>{}</p></div></body>',
    '<body><div class="post comments-open"><p>{}</p></div></body>',
    '<body><div class="sidebar"><div id="comments"><p>{}</p></div></div></body>',
    '<body><form action="/"><input name="q"><p>{}</p><button>Go</button></form></body>',
    '<body><article><p class="share-price">{}</p></article></body>',
    '<body><div class="comment-list"><p>Reader: no!</p></div><nav>Home</nav><article><p>{}</p></article><div class="adSlot">Buy</div></body>',
])
def test_the_only_long_paragraph_is_kept(page):
    assert html_text.main_text(page.format(LONG)) == LONG.strip()


def test_long_comments_stay_out():
    comments = "".join(f"<p>Reader {i} says: {LONG}</p>" for i in range(9))
    assert html_text.main_text(f"<article><p>{LONG}</p></article><div class='comments'>{comments}</div>") == LONG.strip()


def test_unclosed_elements_take_little_time():
    began = time.process_time()
    text = html_text.main_text("<body>" + "<p>some words</b></div>" * 20_000)
    assert text.count("some words") == 20_000 and time.process_time() - began < 2


def test_one_of_many_near_copies_survives_the_pipeline(spark, tmp_path):
    def prose(seed, words):
        pick = random.Random(seed)
        return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))

    shared = "\n".join(prose(i, 25) for i in range(6))
    notice = prose(99, 12)
    texts = [f"{shared}\n{prose(100 + i, 8)}" for i in range(30)] + [f"{prose(200 + i, 60)}\n{notice}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(230, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    judged, lines = quality.judge(docs.withColumnRenamed("source", "host"))
    assert judged.where("kept").count() == 90 and lines.select("line").distinct().count() == 1
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len([i for i in kept if i < 30]) == 1
    assert {i for i in kept if i >= 30} == set(range(30, 90)) - {60}  # one text is the benchmark's
    assert all(notice not in r.text and r.n_chars == len(r.text) for r in kept.values())


def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    pick, compared = random.Random(5), []
    template = [pick.randrange(10**9) for _ in range(near_duplicates.HASHES)]
    signatures = [[pick.randrange(10**9) if pick.random() < 0.03 else h for h in template] for _ in range(400)]
    signatures += [[pick.randrange(10**9) for _ in template] for _ in range(40)]
    sets = spark.createDataFrame(list(enumerate(signatures)), "set_id long, signature array<int>")

    def counted(blocks):
        def count(*args):
            found = blocks(*args)
            compared.append(found.count())
            return found

        return count

    for name in ("_blocks", "_leaf_blocks"):
        monkeypatch.setattr(near_duplicates, name, counted(getattr(near_duplicates, name)))
    groups = near_duplicates.candidate_groups(sets).collect()
    assert {(r.node, r.label) for r in groups} == {(i, 0) for i in range(400)}
    assert sum(compared) < 400


def test_sets_with_a_common_passage_are_not_stored_for_every_split(spark, monkeypatch):
    pick, stored = random.Random(7), []
    passage = [pick.randrange(10**9) for _ in range(near_duplicates.HASHES)]
    signatures = [[h if pick.random() < 0.4 else pick.randrange(10**9) for h in passage] for _ in range(600)]
    signatures += [[pick.randrange(10**9) if pick.random() < 0.05 else h for h in s] for s in signatures[:30]]
    sets = spark.createDataFrame(list(enumerate(signatures)), "set_id long, signature array<int>")
    keep = near_duplicates.cut_and_pack

    def counted(df):
        kept = keep(df)
        if "set_id" in kept.columns:
            stored.append(kept.count())
        return kept

    monkeypatch.setattr(near_duplicates, "cut_and_pack", counted)
    groups = near_duplicates.candidate_groups(sets).collect()
    assert {(r.node, r.label) for r in groups} == {(i, i % 600) for i in [*range(30), *range(600, 630)]}
    assert len(stored) == 2, stored


def test_sets_of_different_groups_meet_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    known = [0] * 300 + list(range(300, 305))
    split = spark.createDataFrame([(i, k, path) for path in (1, 2) for i, k in enumerate(known if path == 1 else range(60))], "set_id long, known long, path long")
    sizes = spark.createDataFrame([(1, 305, 300, 0), (2, 60, 1, 0)], "path long, n long, most long, main long")
    rows = near_duplicates._leaf_blocks(split, sizes).collect()
    met = {}
    for r in rows:
        met.setdefault(r._pair, set()).add(r.set_id)
    together = {(pair.path, a, b) for pair, ids in met.items() for a in ids for b in ids}
    assert all((1, a, b) in together for a in range(300, 305) for b in range(305))
    assert all((2, a, b) in together for a in range(60) for b in range(60))
    assert sum(r._pair.path == 1 for r in rows) == 300 + 5 * 20
