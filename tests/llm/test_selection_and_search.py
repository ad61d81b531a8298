"""Importance resampling, language profiles and ranked search against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airlake.llm.importance import checksums, feature_buckets, resample
from airlake.llm.language_id import identify, learn_profiles, letter_runs
from airlake.llm.ranked_search import EXACT, IMPACT, Best, exact_tiles, query_tiles, search
from airlake.llm.terms import pieces, split_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t", "--", "One two-ONE", "É é,x", "a1\x00b", "x" * 300 + " y", "é" * 90]
# "score", "rank" and "weight" clash with names used inside.
SCHEMA = "doc_id long, text string, score string, rank string, weight string"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé1") for _ in range(rng.randint(1, 9))) for _ in range(300)]

    def text(n):
        return " ".join(vocabulary[min(int(rng.expovariate(0.02)), 299)].title() for _ in range(n))

    rows = [(i, text(rng.randint(1, 90))) for i in range(150)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # copies: ties wider than a result
    rows += [(2000 + i, t) for i, t in enumerate(ODD)] + [(3000, text(20_000)), (3, text(40)), (3, rows[9][1])]
    return spark.createDataFrame([(*r, "s", "r", "w") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def items(spark, docs):
    texts = [r.text for r in docs.where("doc_id IN (7, 20, 30)").orderBy("doc_id").collect()]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, None), (4, "no-such-word"), (5, texts[1].split()[0]), (6, " ".join(["É"] * 30))]
    return spark.createDataFrame([(*r, "d") for r in rows], "item_id long, text string, doc_id string")


def test_terms_stay_inside_their_text():
    terms = split_terms(pa.array(ODD))
    found = bytes(terms.data).decode().split(" ")[:-1]
    assert found == [t for text in ODD for t in terms_of(text)]
    assert np.diff(terms.texts).tolist() == [len(terms_of(t)) for t in ODD]
    sliced = split_terms(pa.array(ODD).slice(4, 2))
    assert sliced.texts.tolist() == [0, 3, 6]


def test_pieces_hold_every_row_once():
    batch = pa.RecordBatch.from_pydict({"text": ["abc" * i for i in range(50)] + [None]})
    parts = list(pieces(iter([batch]), 0, 100))
    assert len(parts) > 5 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_checksums_of_all_lengths():
    data = np.random.default_rng(1).integers(0, 256, 500).astype(np.uint8)
    starts, lengths = np.arange(0, 300), np.arange(0, 300) % 130
    assert checksums(data, starts, lengths).tolist() == [zlib.crc32(data[s:s + n]) for s, n in zip(starts, lengths)]


def test_features_are_runs_within_a_text():
    texts = ["a b a b c", None, "b c", "c"]
    owner, bucket = feature_buckets(split_terms(pa.array(texts)), 3, 1 << 32)
    want = Counter((i, zlib.crc32(" ".join(w[a:a + n]).encode())) for i, t in enumerate(texts) for w in [terms_of(t)]
                   for n in (1, 2, 3) for a in range(len(w) - n + 1))
    assert Counter(zip(owner.tolist(), bucket.tolist())) == want


def drawn_by_hand(rows, target, percent, buckets, least, seed):
    def counts(texts):
        return Counter(zlib.crc32(t.encode()) % buckets for text in texts for t in terms_of(text))

    own, other = counts(t for _, t in rows), counts(target)
    own_all, other_all = sum(own.values()) + buckets, sum(other.values()) + buckets
    gain = [math.floor(1000 * math.log((other[b] + 1) * own_all / ((own[b] + 1) * other_all))) for b in range(buckets)]
    out = []
    for doc, text in rows:
        weight = sum(gain[zlib.crc32(t.encode()) % buckets] for t in terms_of(text))
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(terms_of(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    order = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(order[:percent * len(order) // 100]):
        r[4] = i + 1
    return sorted(map(tuple, out), key=repr)


def test_resampling_equals_plain_python(docs, items):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = resample(docs, items, percent=25, buckets=97, least=20, seed=3)
    want = drawn_by_hand(rows, [r.text for r in items.collect()], 25, 97, 20, 3)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert any(r[4] for r in want)


def test_resampling_of_empty_tables(docs, items):
    assert resample(docs.limit(0), items).collect() == []
    alone = resample(docs.where("doc_id = 2000"), items.limit(0), percent=100, least=0).collect()
    assert [(r.n_features, r.weight, r["rank"]) for r in alone] == [(0, 0, 1)]


def found_by_hand(rows, items, k):
    docs = [(i, Counter(terms_of(t))) for i, t in rows if terms_of(t)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, Counter()).update(terms_of(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, c in docs:
            m = 75 + 25 * sum(c.values()) * n // total
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, times in terms.items()), doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def test_search_equals_plain_python(docs, items):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = found_by_hand(rows, [(r.item_id, r.text) for r in items.collect()], 20)
    assert sorted(map(tuple, search(docs, items, k=20).collect())) == want
    assert {w[0] for w in want} == {1, 2, 5, 6}


def test_search_in_several_blocks_of_items(docs, items, monkeypatch):
    from airlake.llm import ranked_search

    whole = sorted(map(tuple, search(docs, items, k=3).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK", 20)
    assert sorted(map(tuple, search(docs, items, k=3).collect())) == whole


def test_search_of_empty_tables_and_documents_without_a_number(spark, docs, items):
    assert search(docs.limit(0), items).collect() == [] and search(docs, items.limit(0)).collect() == []
    some = spark.createDataFrame([(None, "red fox"), (5, "red fox"), (None, None)], "doc_id long, text string")
    item = spark.createDataFrame([(None, "fox")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in search(some, item).orderBy("rank").collect()] == [(1, 5), (2, None)]


def test_tiles_keep_sums_exact():
    weights = np.array([[3, EXACT // IMPACT * 3, 7], [1, 0, EXACT // IMPACT - 5]], np.int64)
    total = np.zeros_like(weights)
    for part, terms in exact_tiles(weights, np.arange(3)):
        assert part.sum(axis=1).max() * IMPACT < EXACT
        np.add.at(total, (slice(None), terms), part.astype(np.int64))
    assert (total == weights).all()


def test_query_tiles_hold_every_weight():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, 600 * 5000, 9000))
    query, term = cells // 5000, cells % 5000
    value, seen = rng.integers(1, 99, len(cells)), {}
    for queries, parts in query_tiles(query, term, value):
        for dense, used in parts:
            for a, b in zip(*np.nonzero(dense)):
                seen[queries[a], used[b]] = dense[a, b]
    assert seen == {(q, t): v for q, t, v in zip(query, term, value)}


def test_best_keeps_the_smallest_numbers_of_a_tie():
    best = Best(1, 3)
    for ids in ([9, 4], [7, 2, 8], [1, 3]):
        best.add(np.array([0]), np.full((1, len(ids)), 5), np.array(ids), np.zeros(len(ids), bool))
    assert best.rows[3].tolist() == [1, 2, 3]


LETTERS = {"aa": "abcde", "bb": "defgh", "cc": "жзийк"}


def invented(rng, language, n):
    return " ".join("".join(rng.choice(LETTERS[language]) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_languages_of_texts_held_out(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, lang, rng.randint(5, 60)), lang, "x") for i, lang in enumerate(list(LETTERS) * 60)]
    rows += [(900, None, "aa", "x"), (901, "abc", None, "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    profiles = learn_profiles(texts.where("doc_id % 5 != 0"))
    assert profiles.languages == tuple(LETTERS)
    found = texts.where("doc_id % 5 = 0 AND lang IS NOT NULL AND text IS NOT NULL").select("lang", identify(F.col("text"), profiles).alias("f")).collect()
    assert len(found) >= 30 and sum(r.lang == r.f.language for r in found) >= 0.95 * len(found)
    assert all(0 < r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 -- 3",), ("Ж",), ("ß \U00020000",)], "text string")
    assert [r.f.language for r in odd.select(identify(F.col("text"), profiles).alias("f")).collect()][:4] == ["und", "und", "und", "cc"]
    few = learn_profiles(texts, most=10)
    assert few.languages == profiles.languages and len(few.runs)
    nothing = learn_profiles(texts.limit(0))
    assert texts.limit(3).select(identify(F.col("text"), nothing)["language"]).distinct().collect()[0][0] == "und"


def test_letter_runs_equal_plain_python():
    texts = ["Ab  c1d", None, "", "b", "é-É"]
    runs = letter_runs(pa.array(texts))
    text = (runs >> np.uint64(40)).astype(int)
    want = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\W\d_]+", (t or "").lower())
        want[i] = Counter(w[a:a + n] for w in (f" {x} " for x in words) for n in range(1, 5) for a in range(len(w) - n + 1) if w[a:a + n] != " ")
    assert Counter(text.tolist()) == Counter({i: sum(c.values()) for i, c in want.items() if c})
    for i, c in want.items():
        assert sorted(np.unique(runs[text == i], return_counts=True)[1].tolist()) == sorted(c.values())
