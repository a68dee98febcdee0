"""The text and vector operators on small tables, against brute force or exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import (common, mixing, near_texts, near_vectors, packing, passages, quality, topk,
                           toxicity, url_rules, warc)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, n string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(words)]


def test_url_rules_match_longest(spark):
    urls = ["http://a.net/x", "http://A.Example.NET/en/1?q", "https://example.com/de/", "http://b.org/fr/a#b",
            "http://b.org/en/", "http://net", "http://xnet/", "no url", None, "http://a.net/x", "http://..net/", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == got[9] == ("a.net", "/x", "net/", "block")
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][2:] == ("example.com/de/", "block") and got[3] == ("b.org", "/fr/a", "org/fr/", "allow")
    assert got[4][2:] == got[6][2:] == (None, "allow") and got[5] == ("net", "", None, "allow")
    assert got[7] == got[8] == got[11] == ("", "", None, "allow") and got[10][3] == "block"
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 6)).round(1)
    x[40:60] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (300, [None] * 6), (400, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in topk.top_k(table, table.filter("vec_id % 10 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    q = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    for i in range(0, 90, 10):
        scores = q @ q[i]
        want = sorted((-s, j) for j, s in enumerate(scores) if j != i)[:7]
        assert got[i] == [(j, -s) for s, j in want]
    assert set(got) == set(range(0, 90, 10))
    few = table.filter("vec_id < 3")
    assert topk.top_k(few, few.filter("vec_id = 0")).count() == 2
    assert topk.top_k(few.limit(0), few.limit(0)).count() == 0


def test_top_k_of_close_scores(spark):
    # Scores lie so close that many stand just above the range that holds the k-th best one.
    rows = [(0, [1.0, 0.0])] + [(j, [j / 1024, 0.5]) for j in range(1, 300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for scale in (1, 7):
        query = spark.createDataFrame([(0, [scale / 1024, 0.0])], table.schema)
        got = topk.top_k(table, query, k=10).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in got] == [(j, scale * j) for j in range(299, 289, -1)]


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None, "x") for i in range(600)]
                                 + [(900, None, "a", None), (901, " ", None, None)], DOCS)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 602 and sum(r.size for r in rows) == sum(i % 7 + 1 for i in range(600))
    by = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(sum(taken) - target) <= 7 and target <= 3 * size + 1e-6 for (size, target), taken in by.items())
    assert mixing.training_order(docs).count() == sum(r.repeats for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_comes_in_training_order(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7), "abc"[i % 3], "x") for i in range(500)], DOCS)
    rows = mixing.mix_sources(docs.repartition(5)).collect()
    times = [(r.position is None, r.position or 0, r.doc_id) for r in rows]
    assert len(rows) == 500 and times == sorted(times) and not times[0][0] and times[-1][0]


def test_repeats_follow_the_schedule_of_their_source(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "a" if i % 10 == 0 else "bc"[i % 2], "x") for i in range(1000)], DOCS)
    by = {}
    for r in mixing.mix_sources(docs).collect():
        assert len(r.positions) == r.repeats and r.position == (r.positions[0] if r.repeats else None)
        by.setdefault((r.source_size, r.target), []).extend((t, r.size) for t in r.positions)
    (size, target), first = min(by.items())
    assert target == pytest.approx(3 * size)
    for t in (0.2, 0.4, 0.6, 0.8):  # the first source starts at 1.5 times its mean share and ends at half
        assert abs(sum(n for at, n in first if at <= t) - target * (t + 0.5 * (t - t * t))) <= 7
    order = [r.doc_id for r in mixing.training_order(docs).collect() if r.source == "a"]
    assert len(order) == 300 and order[:100] == order[100:200] == order[200:] and len(set(order)) == 100


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    x = np.concatenate([b + rng.normal(scale=0.12, size=(9, 8)) for b in base])
    x[5] = x[6]
    labels = [i % 2 for i in range(len(x))]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(x, labels))]
    rows += [(500, [0.0] * 8, 0), (501, None, 1), (502, x[0].tolist(), None), (503, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (np.equal.outer(labels, labels)) & ~np.eye(len(x), dtype=bool)
    for tile in (near_vectors.TILE, 20):
        monkeypatch.setattr(near_vectors, "TILE", tile)
        got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
        assert len(got) == len(rows)
        assert [got[i].n_links for i in range(len(x))] == links.sum(1).tolist()
        low = np.arange(len(x))
        for _ in low:
            low = np.minimum(low, np.where(links, low[None, :], 999).min(1))
        assert [got[i].component_id for i in range(len(x))] == low.tolist()
        assert all(got[i].n_links == 0 and got[i].kept for i in (500, 501, 502, 503))


def test_packing_round_trip(spark):
    texts = ["a b c", "", None, "word " * 3000, "x" * 5000, "a b c", "<|endoftext|> é\n\n\t "] + [
        " ".join(prose(i, 10 + 17 * i % 300)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    places, total = {}, 0
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 1024 or r.piece == 0
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    assert total == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(places) <= total / 1024 * 1.1 + 1


def test_short_texts_need_one_vocabulary_only(monkeypatch):
    packing._tokenizer.cache_clear()
    monkeypatch.setattr(packing.Tokenizer, "from_file", lambda path: pytest.fail("loaded for short texts"))
    assert all(packing.token_ids(["plain words", "<|endoftext|>"], TOKENIZER))


def test_plan_fills_exact_gaps():
    bins = packing.plan_bins({6: 4, 4: 2, 2: 2, 1: 4}, 10)
    assert sum(n for _, n in bins) == 4 and all(sum(b) <= 10 for b, _ in bins)


def test_near_texts_equal_brute_force(spark, monkeypatch):
    texts = []
    for g in range(12):
        base = prose(g, 40 + 30 * g)
        for k in range(6):
            words = list(base)
            for _ in range(k):
                words[random.Random(g * 10 + k).randrange(len(words))] = f"new{k}"
            texts.append(" ".join(words).upper() if k == 1 else " ".join(words))
    texts += ["", None, "one two", "One  two", "   ", texts[7], "x " * 500]
    docs = spark.createDataFrame([(i, t, "s", "n") for i, t in enumerate(texts)], DOCS)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    low = list(range(len(texts)))
    pairs = [(i, j) for i in low for j in range(i) if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    for name, size in (("TILE_TEXTS", near_texts.TILE_TEXTS), ("TILE_TEXTS", 3), ("TILE_SHINGLES", 500)):
        monkeypatch.setattr(near_texts, name, size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_texts(docs).collect()}
        assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert near_texts.near_texts(docs.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    shared, edited = prose(99, 60), prose(98, 80)
    close = list(edited)
    close[40] = "other"
    texts = [prose(1, 70) + shared + prose(2, 30), prose(3, 10) + shared, prose(4, 200), edited, prose(5, 90) + close,
             shared[:40], [], prose(4, 200)]
    docs = spark.createDataFrame([(i, " ".join(t) or None, "s", "n") for i, t in enumerate(texts)], DOCS)
    found = common.stored(passages.repeated_passages(docs))
    got = {(r.doc_id, r.first_id, r.start_word, r.end_word) for r in found.collect()}
    assert got == {(1, 0, 10, 70), (4, 3, 90, 170), (7, 2, 0, 200)}
    left = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect()}
    assert left[1].split() == texts[1][:10] and left[4].split() == texts[4][:90]
    assert 7 not in left and left[0] == " ".join(texts[0]) and 6 in left
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_many_short_near_copies_need_little_memory():
    rng = np.random.default_rng(5)
    base = rng.integers(1, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.r_[base[:58], rng.integers(1, 1 << 60, 2).astype(np.uint64)]) for _ in range(5000)]
    tracemalloc.start()
    alive = near_texts._possible(np.array([len(s) for s in sets]), [near_texts._bits(s) for s in sets], 80, 100)
    low = near_texts._link_group(np.arange(5000), np.zeros(5000, int), sets, 80, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert alive.all() and not low.any() and peak < 350e6, peak


def test_documents_with_part_of_a_passage_do_not_hide_its_original(spark):
    texts, want = [], set()
    for g in range(40):
        shared = prose(1000 + g, 50)
        texts += [prose(2000 + g, 30) + shared[:45] + prose(3000 + g, 30), prose(4000 + g, 30) + shared[5:] + prose(5000 + g, 30),
                  prose(6000 + g, 30) + shared + prose(7000 + g, 30), prose(8000 + g, 30) + shared + prose(9000 + g, 30)]
        want.add((4 * g + 3, 4 * g + 2, 30, 80))
    docs = spark.createDataFrame([(i, " ".join(t), "s", "n") for i, t in enumerate(texts)], DOCS)
    got = {(r.doc_id, r.first_id, r.start_word, r.end_word) for r in passages.repeated_passages(docs).collect()}
    assert got == want


def test_edited_passage_is_found_behind_documents_with_parts_of_it(spark):
    texts, want = [], set()
    for g in range(40):
        shared = prose(11000 + g, 80)
        close = list(shared)
        close[40] = "other"
        parts = [shared[:44], shared[18:62], shared[36:], shared[10:50], shared, close]
        texts += [prose(12000 + 10 * g + i, 30) + part + prose(13000 + 10 * g + i, 30) for i, part in enumerate(parts)]
        want.add((6 * g + 5, 6 * g + 4, 30, 110))
    docs = spark.createDataFrame([(i, " ".join(t), "s", "n") for i, t in enumerate(texts)], DOCS)
    got = {(r.doc_id, r.first_id, r.start_word, r.end_word) for r in passages.repeated_passages(docs).collect()}
    assert got == want


def test_word_repeated_over_and_over_gives_few_anchors():
    def anchors(words):
        return passages.anchors(common.shingle_hashes([w.encode() for w in words], passages.WIDTH), 19)

    at = anchors(prose(81, 60) + ["the"] * 300 + prose(82, 60))[0]
    assert len(at[(at >= 60) & (at <= 346)]) == 2 and {59, 347} <= set(at.tolist())
    for seed in range(200):  # texts that share 23 words still share an anchor
        rng = random.Random(seed)
        text = sum((rng.choices("uvwxyz", k=rng.randint(1, 8)) * rng.randint(1, 12) for _ in range(18)), prose(seed, 23))
        start = rng.randrange(len(text) - 22)
        alone = anchors(prose(83, 20) + text[start:start + 23] + prose(84, 20))
        assert set(anchors(text)[1].tolist()) & set(alone[1].tolist())


def passages_between(first: list[str], second: list[str]) -> list[tuple]:
    first, second = (common.shingle_hashes([w.encode() for w in t], 5) for t in (first, second))
    return passages.matching_passages(passages.run_index(first, 46), second, 46, 0.8)


def test_phrase_that_also_stands_earlier_keeps_its_passage_whole():
    shared = prose(60, 60)
    phrase = shared[26:34]
    first = prose(61, 20) + phrase + prose(62, 30) + shared
    assert passages_between(first, prose(63, 10) + shared + prose(64, 10)) == [(10, 65, 58)]
    text = ["x"] * 300
    assert [f[:2] for f in passages_between(text, text)] == [(0, 295)]


def test_passage_with_words_put_in_or_left_out_is_judged_whole():
    short = prose(70, 80)
    long = short[:40] + prose(73, 8) + short[40:]
    assert passages_between(prose(71, 20) + short, prose(72, 10) + long + prose(74, 10)) == [(10, 93, 20)]
    assert passages_between(prose(71, 20) + long, prose(72, 10) + short + prose(74, 10)) == [(10, 85, 20)]
    far = short[:40] + prose(73, 30) + short[40:]
    assert passages_between(short, far) == []


def test_compact_windows_equal_definition():
    rng = np.random.default_rng(1)
    for turn in range(100):
        values = rng.integers(0, 9 if turn % 2 else 1 << 40, 60).astype(np.uint64)
        values[[0, 30, -1]] = 0
        want = set()
        for c in np.flatnonzero(values):
            a = b = int(c)
            while values[a - 1] > values[c]:
                a -= 1
            while values[b + 1] >= values[c]:
                b += 1
            if b - a + 1 >= 5:
                want.add((int(c), a, b))
        assert set(zip(*(p.tolist() for p in passages.compact_windows(values, 5)))) == want


def test_archive_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    html = ["é" * 3000, "short", "short", None, "y" * 100, "y" * 100, "", "é" * 3000, "WARC/1.1\r\n\r\n" * 20]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("digest", F.lit(0))
    got = {r.page_id: r for r in warc.archive_pages(pages, folder=str(tmp_path / "a")).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = html.index(text) if len(data) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    files = warc.write_archives(warc.mark_revisits(pages, "page_id", "html"), str(tmp_path / "b"))
    chunks = warc.read_archives(files).filter("record_id = 0").orderBy("chunk").collect()
    assert b"".join(c.data for c in chunks).decode() == html[0] and chunks[-1].last


def test_pair_model_ranks_and_handles_one_kind():
    good = [" ".join(prose(i, 50)).encode() for i in range(40)]
    bad = [" ".join(w + "###" for w in prose(i, 50)).encode() for i in range(40)]
    x = np.array([quality.text_features(t) for t in good + bad + [b""]])
    model = quality.fit_pairs(x[:80:2], np.array([1] * 20 + [0] * 20))
    scores = model.score(x)
    assert (scores[:40] >= 0.3).all() and (scores[40:80] < 0.3).all() and 0 <= scores[80] <= 1
    assert (quality.fit_pairs(x[:9], np.ones(9)).score(x[:9]) >= 0.3).all()


def test_pair_model_learns_from_every_labelled_text(spark):
    # Made up: 26,000 plain texts, of which some are bad for a mark that only 30 of them have.
    marked = F.col("id") % 700 == 3
    docs = spark.range(26_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("plain words "), F.col("id") % 97, F.when(marked, "~").otherwise(" ")).alias("text"))
    labels = spark.range(26_000).select(F.col("id").alias("doc_id"), (~marked).cast("int").alias("quality"))
    known = labels.filter(~quality.held_out(F.col("doc_id")))
    model = quality.train_quality(docs, labels)
    x = np.array([quality.text_features(r.text.encode()) for r in docs.join(known, "doc_id").select("text").collect()])
    assert np.allclose(model.mean, x.mean(0)) and np.allclose(model.scale, x.std(0) + 1e-3, atol=1e-6)
    wrong = quality.score_quality(docs, model).join(labels, "doc_id").filter("(score >= 0.3) <> (quality = 1)")
    assert wrong.count() == 0


def test_texts_become_features_before_they_meet_labels(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text"))
    labels = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    known = quality.labelled_features(docs, labels.unionAll(labels.limit(1)))
    assert known.count() == labels.filter(~quality.held_out(F.col("doc_id"))).count()
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join") < plan.index("MapInArrow")


def test_factors_learn_a_pair_of_terms():
    rng = np.random.default_rng(0)
    rows, y = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.5
        rows.append(np.array(sorted({*rng.integers(10, 40, 5), *([1] if a else []), *([2] if b else [])}), np.int32))
        y.append(int(a and b))
    model = toxicity.fit_factors(rows, np.array(y))
    together, alone = model.score([np.array([1, 2]), np.array([1])])
    assert together > 0.5 > alone
    assert toxicity.fit_factors([], np.array([], int)).score([np.array([], np.int32)])[0] == pytest.approx(0.5)


@pytest.mark.parametrize("rule", [np.logical_and, np.equal])
def test_factors_learn_what_only_a_pair_of_terms_tells(rule):
    rng = np.random.default_rng(3)
    first, second = rng.random((2, 1000)) < 0.5
    y = rule(first, second).astype(int)
    rows = [np.unique(np.r_[rng.integers(100, 3000, 60), [1] * int(a), [2] * int(b)]).astype(np.int32) for a, b in zip(first, second)]
    model = toxicity.fit_best(rows[:600], y[:600], rows[600:800], y[600:800])
    assert ((model.score(rows[800:]) >= 0.5) == y[800:]).mean() >= 0.97
    model.vectors[:] = 0
    assert rule is np.logical_and or ((model.score(rows[800:]) >= 0.5) == y[800:]).mean() < 0.9


def test_factors_find_few_telling_terms_among_many():
    rng = np.random.default_rng(2)
    y = np.arange(1200) % 8 == 0
    rows = [np.unique(np.r_[rng.integers(100, 20_000, 200), rng.integers(0, 8, 1) if toxic else []]).astype(np.int32)
            for toxic in y]
    model = toxicity.fit_factors(rows[:800], y[:800].astype(int))
    toxicity.calibrate(model, rows[800:1000], y[800:1000].astype(int))
    assert ((model.score(rows[1000:]) >= 0.5) == y[1000:]).mean() >= 0.97
    kept = toxicity.telling_terms(rows[:800], y[:800], 3, 10.0)
    assert kept[:8].all() and kept.sum() < 400


def test_classifiers_on_held_out_labels(spark, sf01):
    docs, labels = (common.read_table(spark, sf01, t) for t in ("documents", "labels"))
    for job, label, least in ((quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.9)):
        scores = job(spark, sf01)
        right = scores.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        assert right.first()[0] >= least
    assert scores.count() == docs.count()


def test_components_of_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in common.connected(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
