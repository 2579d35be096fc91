"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import collections
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tiffin.llm import (components, decontamination, language, language_model, licenses, lines, ngram_trie, packing,
                        quality, simhash, substrings, urls)
from tiffin.llm.words import mix

SCHEMA = "doc_id long, text string, lang string, doc string, text_hash long, first string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: distinct, copied, sharing passages, very long, blank and missing."""
    rnd = random.Random(3)
    words = ["the", "Of", "and", *("".join(rnd.choices("abdeiklmnorstuäé", k=rnd.randint(2, 8))) for _ in range(900))]
    prose = [[rnd.choice(words) for _ in range(rnd.randint(60, 200))] for _ in range(24)]
    passage = [rnd.choice(words) for _ in range(70)]
    for i in (5, 9, 17):
        prose[i][20:20] = passage
    out = ["\n".join(" ".join(p[k:k + 9]) for k in range(0, len(p), 9)) for p in prose]
    out += [out[3], out[3] + " more", "", " \n\t ", None, "one", "a b\n" * 300, " ".join(rnd.choices(words, k=20000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that operators use inside; one row repeats, and one has no id."""
    rows = [(i, t, "xx" if i % 2 else "yy", "d", 1, "f") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[5], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = collections.defaultdict(list)
    for row in df.collect():
        rows[row["doc_id"]].append(row)
    return rows


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_contamination_counts_words_in_benchmark_windows(spark, docs, texts, nothing):
    plain = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    fold = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    items = [("a", " ".join(words_of(texts[5])[30:50]).upper()), ("b", texts[7]), ("c", "one"), ("d", None), ("e", "!")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = plain.findall((text or "").translate(fold))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(item)
    found = by_id(decontamination.find_contamination(docs, bench))
    assert sum(map(len, found.values())) == docs.count()
    for i, text in [*enumerate(texts), (None, texts[5])]:
        w, hit, own = plain.findall((text or "").translate(fold)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    own |= windows[tuple(w[k:k + n])]
        for row in found[i]:
            assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(own))
            assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.contaminated for rows in found.values() for r in rows)
    assert decontamination.find_contamination(nothing, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def without_repeated_runs(texts):
    """Each text without the runs of lines that stand earlier, by a search for runs of every length up to six."""
    seen, out = set(), []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 2, min(a + 6, len(lines)) + 1):
                run = tuple(lines[a:b])
                if run[0].strip() and run[-1].strip():
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_repeated_passages_leave_all_but_the_first_place(docs, texts, nothing):
    found = by_id(lines.remove_repeated_passages(docs))
    ids = [None, *range(len(texts))]  # documents without an id come first
    for i, text, left in zip(ids, [texts[5], *texts], without_repeated_runs([texts[5], *texts]), strict=True):
        n_lines = 0 if text is None else text.count("\n") + 1
        assert {(r.text, r.n_lines) for r in found[i]} == {(left, n_lines)}
    out = lines.drop_repeated_passages(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert lines.drop_repeated_passages(nothing).count() == 0


def test_short_passages_inside_texts_are_found(spark):
    rnd = random.Random(11)  # invented lines; each text shares runs of two to five lines with earlier ones
    runs = [[f"shared {i} {k}" if k != 2 else "" for k in range(rnd.randint(2, 5))] for i in range(30)]
    runs = [[*run, f"end {i}"] if not run[-1] else run for i, run in enumerate(runs)]
    texts = ["\n".join(x for k in range(4) for x in [f"own {i} {k}", *rnd.choice(runs)]) for i in range(40)]
    found = by_id(lines.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i][0].text for i in range(40)] == without_repeated_runs(texts)
    kept = "\n".join(found[i][0].text for i in range(40)).split("\n")
    assert all(kept.count(line) <= 1 for run in runs for line in run if line)


def test_repeated_spans_are_cut_from_later_documents(docs, texts, nothing):
    found, earliest = by_id(substrings.remove_repeated_spans(docs)), {}
    for i, text in enumerate(texts):
        w = words_of(text)
        for k in range(len(w) - 49):
            earliest.setdefault(tuple(w[k:k + 50]), i)
    cut = 0
    for i, text in enumerate(texts):
        w, covered = words_of(text), set()
        for k in range(len(w) - 49):
            if earliest[tuple(w[k:k + 50])] < i:
                covered |= set(range(k, k + 50))
        cut += len(covered)
        for row in found[i]:
            assert (row.n_words, row.n_removed) == (len(w), len(covered))
            assert row.text == " ".join(x for k, x in enumerate(w) if k not in covered)
    assert cut and found[None][0].n_removed == 0
    assert substrings.remove_repeated_spans(nothing).count() == 0


def test_simhash_groups_link_all_close_fingerprints(docs, texts, nothing):
    def simhash_of(text):
        w = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        prints = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), seed=42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(p >> b & 1 for p in prints) > len(prints))

    prints, group = [simhash_of(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = by_id(simhash.near_duplicate_groups(docs))
    for i, p in enumerate(prints):
        assert {(r.fingerprint % (1 << 64), r.component_id) for r in found[i]} == {(p, group[i])}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_fingerprint_links_split_large_buckets(spark):
    rng = np.random.default_rng(1)
    values = [int(x) for x in np.unique(np.uint64(0xF0F0F0F0F0F0F0F0) ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)))]
    df = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in values], "fingerprint long")
    roots = components.connected_components(simhash.fingerprint_links(df, tile_rows=8))
    assert roots.count() == len(values) and roots.select("root").distinct().count() == 1


@pytest.mark.parametrize("radius", [4, 8, 11])
def test_fingerprints_a_full_radius_apart_are_linked(spark, radius):
    """The bits that differ are spread as evenly as they can be."""
    far = sum(1 << (64 * k // radius) for k in range(radius))
    df = spark.createDataFrame([(0,), (far,)], "fingerprint long")
    assert simhash.fingerprint_links(df, radius).count() == 1


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}


def test_language_follows_the_nearest_centroid(spark):
    rnd = random.Random(5)  # two invented languages with syllables of their own
    def say(syllables, n):
        return " ".join("".join(rnd.choices(syllables, k=3)) for _ in range(n))
    kinds = {"aa": ["ba", "lo", "mi"], "bb": ["strü", "keg", "ont"]}
    rows = [(i, say(kinds[k], 40), k) for i, k in enumerate(["aa", "bb"] * 40)]
    model = language.fit(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    new = [(i, say(kinds[k], n), k) for i, (k, n) in enumerate([("aa", 3), ("bb", 3), ("aa", 5000), ("bb", 50)])]
    odd = [(10, None, "und"), (11, "", "und"), (12, "123 -- !", "und")]
    df = spark.createDataFrame([*new, *odd], "doc_id long, text string, lang string")
    found = df.select("lang", model.detect(F.col("text")).alias("f")).select("lang", "f.lang", "f.score", "f.rejected").collect()
    assert all(r[0] == r[1] and 0 <= r.score <= 1 and r.rejected == (r[1] == "und") for r in found)
    strange = spark.createDataFrame([("これは日本語の文章です",)], "text string").select(model.detect(F.col("text")).alias("f"))
    assert strange.first().f.rejected


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(2)
    for top in (50, 1 << 20, 1 << 63):
        values = np.unique(rng.integers(0, top, 700, dtype=np.uint64))
        code = ngram_trie.EliasFano.of(values)
        asked = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
        want = {int(v): i for i, v in enumerate(values)}
        assert code.find(asked).tolist() == [want.get(int(v), -1) for v in asked]
    assert ngram_trie.EliasFano.of(np.zeros(0, np.uint64)).find(np.array([3], np.uint64)).tolist() == [-1]


def test_elias_fano_finds_many_neighbours_at_once():
    """Looking up all numbers, a stretch at a time, takes no more than a few times as long as coding them."""
    values = np.unique(np.random.default_rng(8).integers(0, 1 << 44, 500_000, dtype=np.uint64))
    code, stretches = ngram_trie.EliasFano.of(values), range(0, len(values), 99_991)

    def seconds(step):
        begin = time.process_time()
        found = step()
        return time.process_time() - begin, found

    to_code = min(seconds(lambda: ngram_trie.EliasFano.of(values))[0] for _ in range(3))
    runs = [seconds(lambda: [code.find(values[i:i + 99_991]) for i in stretches]) for _ in range(3)]
    assert np.array_equal(np.concatenate(runs[0][1]), np.arange(len(values)))
    assert min(taken for taken, _ in runs) < 4 * to_code


def scores_after(spark, learnt, asked, **options):
    """The scores of some texts by a model of others."""
    df = spark.createDataFrame([*((t, t, True) for t in learnt), *((t, t, False) for t in asked)], "key string, text string, learnt boolean")
    found = language_model.score_texts(df, F.col("learnt"), **options)
    return {r.key: r.score for r in found.where("not doc.learnt").select("doc.key", "score").collect()}


def test_language_model_base_scores_and_order_of_pairs(spark, docs, texts, nothing):
    found = by_id(language_model.score_texts(docs, F.lit(True)).select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "base_score"))
    lower = [[w.encode().lower() for w in words_of(t)] + [None] for t in [*texts, texts[4], texts[5]]]
    counts = collections.Counter(w for ws in lower for w in ws)
    total = sum(counts.values())
    for i in range(len(texts)):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in lower[i])
        assert all((r.n_tokens, r.n_known, r.train_tokens) == (len(lower[i]), len(lower[i]), total) and abs(r.base_score - base) < 1e-6 for r in found[i])
    # A frequent pair is likelier than a rare one, and that than an unknown word.
    scores = scores_after(spark, ["a b a c a b", "b a"], ["a", "a a", "a b", "a c", "a zz"], order=2)
    assert scores["a b"] > scores["a c"] > scores["a zz"]
    unlearnt = language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(unlearnt) == docs.count() and {(r.train_tokens, r.n_known) for r in unlearnt} == {(0, 0)}
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_keeps_every_pair_and_triple(docs, texts, monkeypatch):
    """Against brute force, with one shard and with few common words and frequent ones split among many shards."""
    lower = {i: [w.encode().lower() for w in words_of(t)] + [None] for i, t in enumerate(texts)}
    learnt = [*lower.values(), lower[4], lower[5]]
    grams = [collections.Counter(tuple(ws[k:k + n]) for ws in learnt for k in range(len(ws) - n + 1)) for n in (1, 2, 3)]
    after = [collections.Counter(), *(collections.Counter(g[:-1] for g in level) for level in grams[1:])]
    total = sum(grams[0].values()) + len(grams[0]) + 1

    def chance(gram):
        n = len(gram)
        if n == 1:
            return (grams[0][gram] + 1) / total
        context, lesser = gram[:-1], chance(gram[1:])
        if not after[n - 1][context]:
            return lesser
        return (max(grams[n - 1][gram] - 0.75, 0) + 0.75 * after[n - 1][context] * lesser) / grams[n - 2][context]

    for size, share in ((language_model.SHARD_TOKENS, language_model.LEAST_SHARE), (150, 0.002)):
        monkeypatch.setattr(language_model, "LEAST_SHARE", share)
        found = by_id(language_model.score_texts(docs, F.lit(True), shard_tokens=size).select("doc.doc_id", "score"))
        for i, ws in lower.items():
            want = sum(np.log10(chance(tuple(ws[max(0, k - 2):k + 1]))) for k in range(len(ws)))
            assert all(abs(r.score - want) < 1e-3 * len(ws) for r in found[i])


def test_language_model_remembers_a_rare_pair_of_a_large_corpus(spark):
    scores = scores_after(spark, ["a b", "c d", "x " * 1_500_000], ["a b", "a d"])
    assert scores["a b"] > scores["a d"] + 1


def test_language_model_spreads_a_pair_that_fills_half_the_corpus(spark):
    """Dealt to many shards by text, with the same scores as from one shard."""
    learnt = [f"of the w{i % 7} of the v{i}" for i in range(300)]
    asked = ["of the w1 of", "of the w1 of the", "on the w1", "of the new of", "the of"]
    whole = scores_after(spark, learnt, asked)
    split = scores_after(spark, learnt, asked, shard_tokens=100)
    assert whole.keys() == split.keys() and all(abs(whole[t] - split[t]) < 1e-3 for t in asked)
    assert whole["of the w1 of"] > whole["of the new of"]


def test_language_model_takes_little_memory_for_each_token():
    """A task deals out and scores a million made-up tokens in a few times the room of their four numbers."""
    rng, n = np.random.default_rng(5), 1_000_000
    word = mix(rng.zipf(1.3, n).astype(np.uint64) % np.uint64(300_000))
    text = np.repeat(rng.integers(1, 1 << 62, n // 500, dtype=np.uint64) | np.uint64(1), 500)
    common, counts = np.unique(word, return_counts=True)

    def peak(step, *args):
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        found = step(*args)
        return found, (tracemalloc.get_traced_memory()[1] - before) / n

    tracemalloc.start()
    try:
        dealt, to_deal = peak(language_model._dealt, common, np.zeros(n, np.int32), np.roll(word, 2), np.roll(word, 1), word, text, False)
        scored, to_score = peak(language_model._score_shard, dealt["grams"].to_pylist(), [], common, counts, n + len(common) + 1)
    finally:
        tracemalloc.stop()
    whole = language_model._score_block(dealt["texts"].drop_null().to_pylist(), scored, n + len(common) + 1)
    assert sum(whole["n_tokens"].to_pylist()) == n
    assert to_deal < 105 and to_score < 120, (to_deal, to_score)


def test_language_model_shards_answer_for_n_grams_not_for_texts():
    """What shards return about made-up texts stays about as large when their words are spread over 16 times the shards."""
    rng, n = np.random.default_rng(6), 200_000
    word = mix(rng.zipf(1.3, n).astype(np.uint64) % np.uint64(3_000))
    text = np.repeat(rng.integers(1, 1 << 62, n // 100, dtype=np.uint64) | np.uint64(1), 100)
    common, counts = np.unique(word, return_counts=True)
    total, before, context, sizes, scores = n + len(common) + 1, np.roll(word, 2), np.roll(word, 1), [], []
    for shards in (4, 64):
        shard = (mix(context) % np.uint64(shards)).astype(np.int32)
        dealt = language_model._dealt(common, shard, before, context, word, text, False)
        answers = [language_model._score_shard([grams], [], common, counts, total) for grams in dealt["grams"].to_pylist()]
        sizes.append(sum(pa.array(answer).nbytes for answer in answers))
        whole = language_model._score_block(dealt["texts"].drop_null().to_pylist(), [a for answer in answers for a in answer], total)
        scores.append(dict(zip(whole["mark"].to_pylist(), whole["score"].to_pylist(), strict=True)))
    assert sizes[1] < 1.3 * sizes[0], sizes
    assert scores[1] == pytest.approx(scores[0]) and len(scores[0]) == n // 100


def test_text_measures_by_hand(docs, texts, nothing):
    found = by_id(quality.judge_quality(docs))
    for i, text in enumerate(texts):
        w = words_of(text)
        full = [x for x in (text or "").split("\n") if words_of(x)]
        seen, covered = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)), set()
        for k in range(len(w) - 4):
            if seen[tuple(w[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        for r in found[i]:
            assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
                len(w), sum(map(len, w)), len(full) - len(set(full)), len(covered))
            assert 0 <= r.quality <= 1
    assert quality.judge_quality(nothing).count() == 0


def test_rules_that_agree_weigh_more():
    good, bad, stray = (1, 1, 1), (-1, -1, 1), (1, 1, -1)
    _, weights = quality.estimate_weights([(good, 900), (bad, 90), (stray, 1)])
    assert weights[0][1] > 0 > weights[0][-1] and abs(weights[0][-1]) > abs(weights[2][1])


def test_estimate_equals_one_over_single_documents_and_finds_the_faulty():
    """Invented votes: two rules see one fault and two another, and a fifth rule errs at random."""
    rnd = random.Random(6)
    kinds = [rnd.choices((0, 1, 2), (90, 6, 4))[0] for _ in range(3000)]
    votes = [tuple(-1 if rnd.random() < share else rnd.choice((0, 1, 1, 1)) for share in (
        0.9 * (k == 1), 0.8 * (k == 1), 0.9 * (k == 2), 0.8 * (k == 2), 0.03)) for k in kinds]
    prior, weights = quality.estimate_weights(list(collections.Counter(votes).items()))
    marks = np.array(votes)
    good = np.where((marks == -1).any(axis=1), 0.3, 0.95)
    for _ in range(200):
        odds = np.full(len(votes), np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
        for rule in marks.T:
            bad_share = [(p[rule == -1].sum() + 1) / (p[rule != 0].sum() + 2) for p in (good, 1 - good)]
            odds += np.select([rule == -1, rule == 1], [np.log(bad_share[0] / bad_share[1]), np.log((1 - bad_share[0]) / (1 - bad_share[1]))], 0.0)
        good = 1 / (1 + np.exp(-odds))
    own = np.array([prior + sum(w.get(v, 0.0) for v, w in zip(vs, weights, strict=True)) for vs in votes])
    assert np.abs(1 / (1 + np.exp(-own)) - good).max() < 1e-6
    assert np.mean((own > 0) == (np.array(kinds) == 0)) > 0.97
    lone = [o > 0 for o, vs in zip(own, votes, strict=True) if vs[4] == -1 and vs.count(-1) == 1]
    assert lone and all(lone)  # one vote that others do not share is not enough


def test_languages_without_labels_or_texts(spark, nothing):
    unlabelled = spark.createDataFrame([(1, "some words", None, "d", 1, "f"), (2, "12 !", None, None, None, None), (3, None, "xx", None, None, None)], SCHEMA)
    assert [r.doc_id for r in language.drop_unknown_languages(unlabelled).collect()] == [1]
    assert language.drop_unknown_languages(nothing).count() == 0
    found = unlabelled.select(language.fit(unlabelled).detect(F.col("text")).alias("f")).select("f.*").collect()
    assert {(r.lang, r.score) for r in found} == {("und", 0.0)}


def test_licenses_are_found_anywhere(spark, docs, texts, nothing):
    filler = " ".join(words_of(texts[6]))
    rows = [(i, f"{filler[:40 * i]} ({notice}). {filler}") for i, notice in enumerate(licenses.NOTICES.values())]
    rows += [(100, filler), (101, None), (102, "Released under"), (103, licenses.NOTICES["MIT (full)"].replace("obtaining", "with"))]
    templates = licenses.notice_templates(spark)
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates)
    assert {(i, name) for i, name in enumerate(licenses.NOTICES)} <= {(r.doc_id, r.license) for r in found.collect()}
    assert not found.where("doc_id between 100 and 102").count()
    assert licenses.find_licenses(nothing, templates).count() == 0
    with pytest.raises(ValueError):
        licenses.find_licenses(docs, spark.createDataFrame([("x", "too short")], "license string, text string"))


def test_urls_follow_the_longest_rule_or_mined_tokens(spark):
    listed = [("http://A.Example.org/es/1?x", "example.org/es/", "block"), ("https://b.org/es/1", "org/", "allow"),
              ("ftp://example.org/en/12#a/b", "example.org/en/1", "block"), ("http://shop.com/de/5", "com/de/", "block"),
              ("http://shop.com/fr/5", "com/fr/", "allow"), ("http://badorg/es/", None, None)]
    rows = [(i, url) for i, (url, _, _) in enumerate(listed * 9)] + [(900, "http://x.net/de/7"), (901, None), (902, "x.org/es/")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    for i, (_, rule, verdict) in enumerate(listed):
        assert found[i].rule == rule and verdict in (None, found[i].verdict)
    assert found[0].host == "a.example.org" and found[0].path == "/es/1"
    assert found[900].verdict == "block"  # as other urls with a folder named de
    assert all((found[i].host, found[i].path, found[i].rule) == ("", "", None) for i in (901, 902))


def test_packed_pieces_hold_each_token_once(docs, texts, nothing):
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=256).collect()
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert [s * 256 + o for s, o, _ in places] == [0, *np.cumsum([n for _, _, n in places])[:-1].tolist()]
    assert all(o + n <= 256 for _, o, n in places)
    for i, text in enumerate(texts):
        if i != 4:  # its row repeats
            ids = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
            assert np.frombuffer(ids, "<u4").tolist() == [*encode.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(nothing, path).count() == 0
