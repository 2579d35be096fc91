"""Search, resampling and exact duplicates against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tiffin.llm import exact, resampling, search

SCHEMA = "doc_id long, text string, lang string, doc string, digest long, score string, rank int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms_of(text):
    return [t.translate(FOLD) for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with frequent and rare words, copies, ties, odd ones and a very long one."""
    rnd = random.Random(8)
    vocabulary = ["the", "Of", "É", *("".join(rnd.choices("abdeiklmnorstuäé中7", k=rnd.randint(1, 9))) for _ in range(400))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rnd.choices(vocabulary, weights, k=rnd.randint(5, 120))) for _ in range(150)]
    texts += [texts[3]] * 30 + [texts[4].replace(" ", "\t \n")] * 3 + ["", None, " ", "!?", "one", "x" * 700 + " the " + "ß" * 300]
    texts += [" ".join(rnd.choices(vocabulary, weights, k=30_000))]
    rnd.shuffle(texts)
    return [(7 * i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "d", 1, "s", 2) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def items(spark, rows):
    asked = [(i, t) for i, t in rows[::9] if t is None or len(t) < 5000] + [(9001, None), (9002, "?"), (9003, "nowhere"), (9004, "the THE the")]
    return asked, spark.createDataFrame([(i, t, 1) for i, t in asked], "item_id long, text string, doc_id long")


def ranking(rows, asked, top):
    """Every document scored for every item."""
    terms = {i: collections.Counter(terms_of(t)) for i, t in rows}
    terms = {i: c for i, c in terms.items() if c}
    n_docs, total = len(terms), sum(c.total() for c in terms.values())
    holding = collections.Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in asked:
        scores = []
        for i, counts in terms.items():
            m = 75 + 25 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms_of(text) if counts[t])
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(out)


@pytest.mark.parametrize(("top", "block_terms", "most_docs"), [(20, 1 << 15, 4096), (3, 200, 16)])
def test_search_ranks_as_if_every_document_were_scored(docs, rows, items, monkeypatch, top, block_terms, most_docs):
    monkeypatch.setattr(search, "_MOST_DOCS", most_docs)
    found = search.rank_documents(docs, items[1], top, block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranking(rows, items[0], top)


def test_search_skips_blocks_that_cannot_score_enough():
    rng = np.random.default_rng(4)
    values = np.where(rng.random((60, 900)) < 0.1, rng.integers(1, 1000, (60, 900)), 0).astype(np.int32)
    weights = rng.integers(1, 50, 60)
    segment = search._Segment(values, weights)
    terms = np.arange(0, 60, 4)
    scores = weights[terms] @ values[terms].astype(np.int64)
    least = int(np.sort(scores)[-10])
    found, own = segment.search(terms, weights[terms], [terms] * len(terms), least, 10)
    assert set(np.flatnonzero(scores >= least)) == set(found.tolist()) and (scores[found] == own).all()


def test_search_of_nothing(spark, docs, items):
    nothing = spark.createDataFrame([], SCHEMA)
    assert search.rank_documents(nothing, items[1]).count() == 0
    assert search.rank_documents(docs, items[1].limit(0)).count() == 0


def features_of(text):
    w = terms_of(text)
    return [" ".join(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)]


def test_features_fall_into_the_buckets_of_their_checksums(rows):
    texts = [text for _, text in rows]
    found, at = collections.defaultdict(list), 0
    for counts, owners, buckets in resampling.text_features(pa.array(texts)):
        for owner, bucket in zip(owners.tolist(), buckets.tolist(), strict=True):
            found[at + owner].append(bucket)
        assert counts.tolist() == [len(terms_of(t)) for t in texts[at:at + len(counts)]]
        at += len(counts)
    assert at == len(texts)
    for i, text in enumerate(texts):
        assert sorted(found[i]) == sorted(zlib.crc32(f.encode()) % 10_000 for f in features_of(text))


def test_importance_ranks_match_a_full_sort(docs, rows, items, monkeypatch):
    monkeypatch.setattr(resampling, "BRACKET_ROWS", 10)
    def count(texts):
        return collections.Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features_of(t))
    corpus, target = count(t for _, t in rows), count(t for _, t in items[0])
    s_all, t_all = corpus.total() + 10_000, target.total() + 10_000
    want = {}
    for i, text in rows:
        buckets = [zlib.crc32(f.encode()) % 10_000 for f in features_of(text)]
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-want[i][2], i) for i, t in rows if len(terms_of(t)) >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(able[:30 * len(able) // 100], 1)}
    found = resampling.importance_ranks(docs, items[1], percent=30)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {
        i: (*want[i], ranks.get(i)) for i in want}
    drawn = resampling.resample(docs, items[1], percent=30)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_resampling_of_nothing_and_towards_nothing(spark, docs, items):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.importance_ranks(nothing, items[1]).count() == 0
    assert resampling.importance_ranks(docs, items[1].limit(0)).count() == docs.count()


@pytest.mark.parametrize("values", [list(range(500)), [3] * 400 + list(range(100)), [5] * 500, [-(i ** 3) for i in range(500)]])
def test_nth_highest_narrows_its_bracket(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    for n in (1, 2, 37, 499, 500):
        assert resampling.nth_highest(df, "v", n, accuracy=20, bracket_rows=30) == sorted(values, reverse=True)[n - 1]


def test_cuckoo_index_finds_what_is_live():
    rnd = random.Random(5)
    index, live = exact.CuckooIndex(buckets=2), {}
    for entry in range(3000):
        live[entry] = rnd.getrandbits(64)
        index.add(live[entry], entry)
        if entry % 3 == 0:
            gone = rnd.choice(list(live))
            index.remove(gone)
            del live[gone]
    assert index.keys == live and all(entry in index.find(key) for entry, key in live.items())
    assert sum(1 for mark in index.marks if mark) == len(live) and index.buckets > 2
    assert sum(len(index.find(rnd.getrandbits(64))) for _ in range(2000)) < 20


@pytest.mark.parametrize("held_bytes", [1, 5000, exact.HELD_BYTES])
def test_equal_texts_form_groups(docs, rows, held_bytes):
    def normal(text):
        return re.sub("[\x20\x09-\x0d]+", " ", text or "")
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    found = {r.doc_id: r for r in exact.exact_duplicates(docs, held_bytes).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        same = groups[normal(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(same), len(same), i == min(same))
        assert found[i].digest == hashlib.sha256(normal(text).encode()).digest()


def test_one_document_of_each_text_stays(spark, docs, rows):
    odd = spark.createDataFrame([(None, "same", *["x"] * 2, 1, "s", 2), (5, "same", *["y"] * 2, 1, "s", 2), (5, "same", *["y"] * 2, 1, "s", 2),
                                 (None, "alone", None, None, None, None, None)], SCHEMA)
    kept = exact.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and sorted((r.text, r.doc_id) for r in kept.collect()) == [("alone", None), ("same", 5)]
    assert exact.drop_exact_duplicates(docs).count() == len({re.sub("[\x20\x09-\x0d]+", " ", t or "") for _, t in rows})
    assert exact.drop_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
