"""Training-data operators against brute force on small made-up rows, odd ones included."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystar.llm import (
    decontamination, html_text, language_model, languages, mixing, near_duplicates, quality, repeated_lines,
    sharding, shingles, toxicity,
)
from paystar.operators.graph import connected_components

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), language_model.VOCABULARY_FILE)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: copies, near copies, boilerplate, NULLs, empty and long texts, repeated rows and ids."""
    notice = "all rights reserved by the made up publisher of this page"
    texts = [prose(i) + "\n" + notice for i in range(60)]
    texts += [texts[0]] * 5 + [prose(1, 300) + f" x{i}" for i in range(6)]
    texts += [None, None, "", "  \n\t ", "ja", "\n".join(prose(900 + i, 30, 9000) for i in range(700)), notice * 3]
    texts += ["intro " + prose(7000, 40) + " outro", prose(7000, 40).upper() + "."]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], None, None, None), (4, "another text under a used id", "de", "s1", 1)]
    at = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).withColumn("links", F.lit(1)).write.parquet(f"{at}/documents.parquet")
    items = [(1, prose(7000, 40)), (2, prose(7001, 30)), (3, None), (4, "too short"), (1, prose(7000, 40))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(60)] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    pages = [(1, "u", "<p>Hello &amp; bye</p>"), (2, None, None), (3, "u", ""), (3, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{at}/pages.parquet")
    return at


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("none"))
    for name in ("documents", "benchmark", "labels", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{at}/{name}.parquet")
    return at


def rows_of(folder, spark):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


@pytest.mark.parametrize("query", [
    mixing.mixed_documents, sharding.document_shards, quality.judged_documents, near_duplicates.near_duplicate_documents,
    decontamination.leaked_documents, repeated_lines.documents_without_repeats, toxicity.document_toxicity,
    languages.document_languages, html_text.page_texts,
])
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_targets_are_shared_again_above_the_cap():
    targets = mixing.capped_targets({"a": 10, "b": 1000, "c": 0}, {"a": 3, "b": 1, "c": 2})
    assert targets == {"a": 30.0, "b": 980.0, "c": 0.0}


def test_flow_uses_each_pattern_once_before_any_twice():
    flow = mixing.route_supplies({("a",): 10, ("a", "b"): 10}, {"a": 12, "b": 8})
    assert flow == {("a",): {"a": 10}, ("a", "b"): {"a": 2, "b": 8}}
    flow = mixing.route_supplies({("a",): 10}, {"a": 99})
    assert flow == {("a",): {"a": 30}}


def test_mix_meets_targets_with_whole_documents(spark, folder):
    rows = mixing.mixed_documents(spark, folder).collect()
    assert len(rows) == len(rows_of(folder, spark))
    taken, target, short = collections.Counter(), {}, collections.Counter()
    for r in rows:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source_size] += r.taken
        short[r.source_size] += 3 * r.size if r.size < 1000 else 0
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    # One source is mostly a single text that doesn't fit: all others are then used as often as allowed.
    assert all(abs(taken[s] - target[s]) <= 60 or taken[s] == short[s] for s in target)
    mix = mixing.mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    assert mix.count() == sum(r.copies for r in rows if r.size)
    assert mix.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "links"]


def test_overlapping_sources_share_documents(spark):
    rows = spark.createDataFrame([(i, ["a"] if i % 2 else ["a", "b"], 1, hash(i * 7919)) for i in range(100)], "id long, m array<string>, size long, h long")
    chosen, _, _ = mixing.choose_copies(rows, "m", "size", "h", quotas={"a": 60, "b": 30})
    served = collections.Counter(s for r in chosen.collect() for s in r.served)
    assert served == {"a": 60, "b": 30}


def test_shards_are_gapless_balanced_and_keep_copies_together(spark, folder):
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == len(rows_of(folder, spark)) and {r.shard for r in rows} <= set(range(40))
    slots, homes = collections.defaultdict(list), collections.defaultdict(set)
    for r in sharding.shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 4).collect():
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(len(h) for h in homes.values()) == 1
    loads = np.random.default_rng(1).random((4000, 3))
    load = np.array([loads[sharding.pack(loads, 8) == s].sum(0) for s in range(8)])
    assert (load.max(0) / load.min(0) < 1.02).all()


def test_quality_measures_match_a_plain_count(spark, folder):
    got = collections.Counter((r.doc_id, r.n_words, r.n_dup_lines, r.n_repeat_words) for r in quality.judged_documents(spark, folder).collect())
    want = collections.Counter()
    for r in rows_of(folder, spark):
        words = (r.text or "").split()
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        twice = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        want[r.doc_id, len(words), len(lines) - len(set(lines)), len(twice)] += 1
    assert got == want


def test_boilerplate_lines_go_and_copies_stay(spark):
    menu = "home about contact and other made up menu entries"
    texts = [prose(i) + "\n" + menu for i in range(50)] + [prose(1000)] * 60 + ["\n".join([menu] * 2 + ["only a few own words are here now"])]
    docs = spark.createDataFrame([(i, t, None, "h", None) for i, t in enumerate(texts)], SCHEMA)
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert set(cleaned) == set(range(110))
    assert cleaned[0] == prose(0) and cleaned[60] == prose(1000)


def similar(texts):
    sets = [set(s.tolist()) for s in shingles.shingle_sets(texts, 5)]
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                yield i, j


def test_near_duplicates_match_all_pairs(spark, folder):
    rows = rows_of(folder, spark)
    links = collections.Counter(x for pair in similar([r.text for r in rows]) for x in pair)
    got = near_duplicates.near_duplicate_documents(spark, folder).collect()
    assert collections.Counter((r.doc_id, r.n_links) for r in got) == collections.Counter((r.doc_id, links[i]) for i, r in enumerate(rows))
    kept = near_duplicates.drop_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    group = list(range(len(rows)))
    for i, j in similar([r.text for r in rows]):
        group = [group[j] if g == group[i] else g for g in group]
    assert kept.count() == len(set(group))
    assert not list(similar([r.text for r in kept.collect()]))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    base = prose(1, 200, 9000)
    rows = [(i, base + f" tail{i}") for i in range(30)] + [(100 + i, prose(50 + i)) for i in range(10)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert all(got[i] == (0, 29) for i in range(30)) and all(got[i] == (i, 0) for i in range(100, 110))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (101, 103), (103, 102)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100, 101: 101, 102: 101, 103: 101}


def test_leaks_are_found_whatever_case_and_punctuation(spark, folder):
    got = {(r.doc_id, r.item_id): (r.similarity, r.n_words) for r in decontamination.leaked_documents(spark, folder).collect()}
    leaks = [r.doc_id for r in rows_of(folder, spark) if prose(7000, 40) in (r.text or "").lower()]
    assert len(leaks) == 2 and got == {(i, 1): (1.0, 40) for i in leaks}


def test_changed_items_count_by_weighted_similarity(spark):
    words = [f"v{i}" for i in range(60)]
    near, far = words.copy(), words.copy()
    near[30], far[10], far[30], far[45] = "x", "x", "y", "z"
    docs = spark.createDataFrame([(1, "a b " + " ".join(near) + " c"), (2, " ".join(far)), (3, " ".join(words[3:]))], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(9, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id: round(r.similarity, 3) for r in found.collect()} == {1: round(51 / 61, 3), 3: round(53 / 56, 3)}


def test_columns_of_any_name_pass_the_pipeline_stages(spark, folder):
    names = ["_row", "_kept", "_lines", "_judged", "_group", "_slice", "_bytes", "lines", "row", "doc", "kept", "judged", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    named = docs.select("*", *[F.lit(f"{n}!").alias(n) for n in names])
    values = F.array(*[f"`{n}`" for n in names]).alias("values")
    for stage in (quality.clean_documents, near_duplicates.drop_near_duplicates, mixing.mix_documents, sharding.shard_documents):
        got = stage(named)
        assert got.columns[: len(named.columns)] == named.columns
        assert [tuple(r[0]) for r in got.select(values).distinct().collect()] == [tuple(f"{n}!" for n in names)]


def shingles_of(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_changed_copies_are_found_as_by_comparing_every_window(spark):
    """Made-up items, and copies with words changed in the middle or at an end until they are barely similar enough."""
    pick, items, docs, want = random.Random(8), [], [], {}
    for n in range(400):
        words = [f"v{n}x{i}" for i in range(pick.choice([25, 40, 100]))]
        changed, size = words.copy(), len(words)
        share = pick.choice([0.08, 0.1, 0.11, 0.12])
        at = pick.choice([0, size - int(share * size)]) if n % 4 else pick.randrange(size - 9)
        for i in range(at, at + int(share * size) if n % 4 else at + 1 + size // 60):
            changed[i] = f"c{i}"
        doc, own = [f"b{i}" for i in range(7)] + changed + [f"a{i}" for i in range(5)], shingles_of(words)
        windows = [shingles_of(doc[i : i + size]) for i in range(len(doc) - size + 1)]
        best = max(len(own & w) / len(own | w) for w in windows)
        items.append((n, " ".join(words)))
        docs.append((n, " ".join(doc)))
        if best >= 0.8:
            want[n] = best
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.similarity <= want[r.doc_id] + 1e-9 for r in found)
    assert len(want) > 200 and len(found) >= 0.99 * len(want)


def test_short_items_and_scripts_without_blanks_are_found(spark):
    texts = ["so, Forty Two!", "forty and two", "他说今天天气很好我们去公园吧。", "今天天气很坏", "ตอบว่าใช่แล้วครับ", None, "", "two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "forty two"), (2, "今天天气很好我们去公园"), (3, "ใช่แล้วครับ"), (4, "two"), (5, None), (6, " . "), (7, "去公园")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): (1.0, 1), (0, 4): (1.0, 2), (1, 4): (1.0, 2), (7, 4): (1.0, 0), (2, 2): (1.0, 2), (2, 7): (1.0, 10), (4, 3): (1.0, found[4, 3][1])}
    wide = docs.select("*", F.lit(1).alias("_leaked"), F.lit(2).alias("words"))
    assert sorted(r.doc_id for r in decontamination.drop_leaked_documents(wide.unionByName(wide), benchmark).collect()) == sorted([0, 1, 3, 5, 6, 7] * 2)


def test_repeated_passages_match_brute_force(spark, tmp_path):
    pick = random.Random(3)
    pool = [prose(i, pick.choice([4, 15, 30, 60])) for i in range(25)]
    texts = ["\n".join(pick.choice(pool) if pick.random() < 0.8 else prose(pick.random()) for _ in range(12)) for _ in range(40)]
    texts += ["\n".join(pool[:9]), "x\n" + "\n".join(pool[:9]), None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    lines, places, want = [(t or "").split("\n") for t in texts], collections.defaultdict(list), {}
    for d, doc in enumerate(lines):
        gone = set()
        for i, line in enumerate(doc):
            for e, j in places[line] if line else ():
                n = 0
                while i + n < len(doc) and j + n < len(lines[e]) and doc[i + n] == lines[e][j + n]:
                    n += 1
                if sum(len(x.split()) for x in doc[i : i + n]) >= 50:
                    gone |= set(range(i, i + n))
            places[line].append((d, i))
        want[d] = gone
    got = {r.doc_id: r for r in repeated_lines.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert {d: set(r.removed_lines) for d, r in got.items()} == want
    assert all((got[d].text or "") == "\n".join(x for i, x in enumerate(lines[d]) if i not in want[d]) for d in got)


def test_page_text_keeps_short_lines_of_the_article():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use made up cookies</div><article><h1>Title &amp; more</h1><p>First <b>long\n part</b> of a text
    that goes on for a while, as prose does.</p><p>Short.</p><div id="comments"><p>A reader's remark</p></div></article>
    <div><a>one</a> <a>two</a> <a>three</a></div><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == [
        "Title & more", "First long part of a text that goes on for a while, as prose does.", "Short."]


def test_pages_without_html_have_no_text(spark, folder):
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.page_texts(spark, folder).collect())
    assert got == [(1, "Hello & bye", 11), (2, "", 0), (3, "", 0), (3, "", 0)]


@pytest.fixture(scope="module")
def real(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, real):
    known = spark.read.parquet(f"{real}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held = languages.document_languages(spark, real).where("held_out").join(known, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark, folder):
    got = {r.doc_id: r for r in languages.document_languages(spark, folder).collect()}
    odd = [r.doc_id for r in rows_of(folder, spark) if not any(map(str.isalpha, r.text or ""))]
    assert odd and all(got[i].lang_pred == "und" and got[i].score == 0 for i in odd)


def test_toxicity_of_held_out_documents(spark, real):
    labels = spark.read.parquet(f"{real}/labels.parquet").select("doc_id", "toxic")
    held = toxicity.document_toxicity(spark, real).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in held if r.toxic == y] for y in (1, 0))
    assert np.mean([(t > c) + 0.5 * (t == c) for t in toxic for c in clean]) > 0.8
    assert np.mean([c >= toxicity.TOXIC_FROM for c in clean]) < 0.05


def test_windows_score_each_token_once():
    lengths = np.array([1, 16, 17, 40])
    stream = np.arange(lengths.sum())
    windows, place = language_model.windows_of(stream, lengths, -1)
    scored = windows[:, language_model.CONTEXT :].ravel()
    assert (scored[place] == stream).all() and (scored >= 0).sum() == len(stream)
    assert set(windows[-1][: language_model.CONTEXT]) == set(range(50, 50 + language_model.CONTEXT))


@pytest.fixture(scope="module")
def vocabulary():
    with open(VOCABULARY, "rb") as file:
        return file.read()


def test_attention_beats_word_counts_on_held_out_texts(spark, real):
    rows = language_model.document_scores(spark, real).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in rows_of(real, spark)}
    assert all(r.n_tokens == words[r.doc_id] + 1 and r.n_known <= r.n_tokens for r in rows)
    assert rows[0].train_tokens == sum(r.n_tokens for r in rows if not r.held_out)
    held = [r for r in rows if r.held_out]
    assert sum(r.score - r.base_score for r in held) > 0.1 * sum(r.n_tokens for r in held)


def test_word_counts_of_the_language_model_match_a_plain_count(spark, folder, vocabulary):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    training = docs.where("doc_id % 2 = 0")
    tokens = lambda text: [*language_model.lower_words(text), None]
    counts = collections.Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    base = lambda text: sum(np.log10((counts[w] + 0.5) / total) for w in tokens(text))
    want = sorted((r.doc_id or -1, len(tokens(r.text)), sum(w in counts for w in tokens(r.text)), base(r.text)) for r in docs.collect())
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in language_model.score_documents(docs, training, vocabulary).collect())
    assert got == [(i, n, k, pytest.approx(b)) for i, n, k, b in want]


def test_rare_words_keep_their_share_of_the_corpus(spark, folder, vocabulary, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is not null").select("doc_id", "text")
    monkeypatch.setattr(language_model, "train_model", lambda *_: language_model.AttentionModel())
    scores = []
    for words in (200_000, 10):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", words)
        scores.append(sorted((r.doc_id, r.n_tokens, r.score) for r in language_model.score_documents(docs, docs, vocabulary).collect()))
    assert scores[0] == [(i, n, pytest.approx(score, rel=1e-6)) for i, n, score in scores[1]]


def test_language_model_gradient_and_masks(vocabulary):
    texts = [prose(i, 40, 12) for i in range(6)] + ["", None, "one"]
    counts = language_model.Counts(np.zeros(0, np.int64), np.zeros(0, np.int64), 20.0)
    batch, model = language_model.Texts(texts, vocabulary, counts), language_model.AttentionModel()
    rows = np.arange(len(batch.windows))

    def loss():
        corpus, other = model.score(batch)
        return -np.log(corpus * batch.share[batch.codes] + other).mean()

    grad = model.gradient(batch, rows)
    for name in model.p:
        at = np.unravel_index(np.abs(grad[name]).argmax(), grad[name].shape)
        before, ends = model.p[name][at], []
        for change in (0.02, -0.02):
            model.p[name][at] = before + change
            ends.append(loss())
        model.p[name][at] = before
        assert (ends[0] - ends[1]) / 0.04 == pytest.approx(grad[name][at], rel=0.02, abs=1e-5)
    # What comes after a word, and other texts, don't change its probability.
    alone = language_model.Texts([" ".join(texts[0].split()[:20])], vocabulary, counts)
    for a, b in zip(model.score(alone), model.score(batch)):
        assert a[:20] == pytest.approx(b[:20], abs=1e-6)


def test_an_empty_table_has_no_language_model_scores(spark, empty, vocabulary):
    docs = spark.read.parquet(f"{empty}/documents.parquet")
    assert language_model.score_documents(docs, docs, vocabulary).collect() == []


def test_a_long_document_at_the_cut_leaves_no_gap(spark):
    rows = [(i, ["a"], 10, 1000 + i) for i in range(1000)] + [(1000, ["a"], 5000, 15)]
    docs = spark.createDataFrame(rows, "id long, m array<string>, size long, h long")
    chosen, _, _ = mixing.choose_copies(docs, "m", "size", "h", quotas={"a": 8000})
    assert chosen.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 8000


def test_boilerplate_counts_by_different_documents(spark):
    shared = prose(1, 80, 9000)
    texts = [shared + "\n" + prose(i, 20, 9000) for i in range(100, 125)]
    others = [prose(i) for i in range(200, 250)] + [prose(300)] * 3000
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts + others)], "doc_id long, text string, host string")
    judged, _ = quality.judge(docs)
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(25))


def test_page_text_keeps_tables_and_lists_of_short_items():
    long = "A long part of a text that goes on for quite a while, as prose in an article does, and then some more."
    cells = [f"c{i}" for i in range(12)]
    table = "<table>" + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in zip(cells[::2], cells[1::2])) + "</table>"
    items = [f"item {i}" for i in range(12)]
    body = f"<p>{long}</p>{table}<p>{long}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{long}</p>"
    menu = "<div>" + "".join(f"<p><a href='/{i}'>Go {i}</a></p>" for i in range(12)) + "</div>"
    want = [long, *cells, long, *items, long]
    for tag in ("article", "div"):
        assert html_text.main_text(f"<body>{menu}<{tag}>{body}</{tag}>{menu}</body>").split("\n") == want
    assert html_text.main_text(f"<body>{menu}{body}{menu}</body>").split("\n") == want
