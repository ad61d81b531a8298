"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airlake.llm import language_model
from airlake.llm.document_join import similar_documents
from airlake.llm.fingerprints import containment, fingerprint, likeness, sketch
from airlake.llm.hashing import word_hashes
from airlake.llm.line_dedup import without_repeated_lines
from airlake.llm.mixing import apportion, mix, mixed_documents, target_sizes
from airlake.llm.neighbour_graph import nearest_by_graph
from airlake.llm.neighbours import nearest
from airlake.llm.packing import cutting_stock, pack
from airlake.llm.text import word_count
from airlake.llm.token_archive import Coder, read_archive, scaled, write_archive
from airlake.llm.tool_calls import format_chats, link_calls
from airlake.llm.toxicity import Matcher, counted_terms, learn, score_toxicity

SCHEMA = "doc_id long, text string, source string, size string"  # size clashes with names used inside


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = sentence(rng, 120)
    edited = base.rsplit(" ", 2)[0] + " other end"
    rows = [(1, base, "a"), (2, base, "a"), (3, edited, "b"), (4, sentence(rng, 80), None), (5, None, "b"), (6, "", "b"),
            (7, " \n\t", "a"), (8, "two words", "b"), (9, sentence(rng, 3000), "a"), (None, sentence(rng, 30), "a"), (4, sentence(rng, 20), "a")]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_word_hashes_depend_on_the_word_alone():
    hashes, at = word_hashes(pa.array(["One two\tONE", None, "", "two\x0b", "É é"]))
    assert at.tolist() == [0, 3, 3, 3, 4, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and hashes[4] != hashes[5]


def test_near_duplicates_share_a_component(docs):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in similar_documents(docs).collect()}
    assert {found[k] for k in found if k[0] in (1, 2, 3)} == {1}
    assert found[5, 0] == 5 and found[6, 0] == 6 and found[7, 0] == 7 and found[8, 1] == 8
    assert similar_documents(docs.limit(0)).count() == 0


def test_inner_tables_go_and_the_result_stays(spark):
    from airlake.llm.storage import stored, stored_alone

    inner = []

    def build():
        inner.append(stored(spark.range(5), "inner"))
        return inner[0].where("id > 2")

    out = stored_alone(build, "result")
    assert sorted(r.id for r in out.collect()) == [3, 4]
    path = inner[0].inputFiles()[0].rsplit("/", 1)[0]
    assert spark.read.schema("id long").parquet(path).count() == 0


def test_later_repeats_of_lines_go(spark):
    line, near = "alpha beta gamma delta epsilon zeta eta theta iota kappa", "alpha beta gamma delta epsilon zeta eta theta iota other"
    rows = [(1, f"{line}\nshort line\nshort line"), (2, f"new words stand here alone today\n{near}"), (3, line), (4, None)]
    out = dict(without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert out == {1: rows[0][1], 2: "new words stand here alone today", 3: "", 4: None}


def test_exact_copies_of_long_lines_of_few_words_go(spark):
    unspaced, few = "这是为测试编写的一整段没有空格的文字，它在后面的文档中再次出现。", "extraordinarily long-winded heading"
    rows = [(1, f"{unspaced}\n{few}\n}}\n{' ' * 30}"), (2, f"{few} \n}}\n{' ' * 30}\n{unspaced}"), (3, f"{unspaced}另\nshort line\nshort line")]
    out = dict(without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert out == {1: rows[0][1], 2: f"}}\n{' ' * 30}", 3: rows[2][1]}


def test_sketches_estimate_likeness(spark):
    rng = random.Random(5)
    long = sentence(rng, 4000)
    part = " ".join(long.split()[:1000])
    row = (spark.createDataFrame([(long, part, None)], "a string, b string, c string").select(*[sketch(c).alias(c) for c in "abc"])
           .select(likeness(F.col("a"), F.col("b")).alias("ab"), containment(F.col("b"), F.col("a")).alias("b_in_a"),
                   likeness(F.col("a"), F.col("c")).alias("ac"), likeness(F.col("c"), F.col("c")).alias("cc"), fingerprint(F.col("c")).alias("f")).first())
    assert abs(row.ab - 0.25) < 0.1 and row.b_in_a == 1.0 and row.ac == 0 and row.cc == 1 and row.f


def test_sainte_lague_matches_highest_quotients():
    rng = random.Random(1)
    for _ in range(30):
        votes, limits = [rng.randint(1, 99) for _ in range(6)], [rng.randint(1, 30) for _ in range(6)]
        seats, want = rng.randint(0, 60), [0] * 6
        for _ in range(min(seats, sum(limits))):
            i = max((i for i in range(6) if want[i] < limits[i]), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))
            want[i] += 1
        assert apportion(votes, seats, limits) == want


def test_mix_takes_what_it_says(docs):
    assert target_sizes([100, 10], [1, 1], 1.5, 2) == [145, 20]
    mixed = mix(docs, word_count("text"))
    taken = sum(r.taken for r in mixed.collect())
    out = mixed_documents(mixed)
    assert out.columns == docs.columns
    assert out.select(F.sum(word_count("text"))).first()[0] == taken
    assert mix(docs.limit(0), word_count("text")).count() == 0


def test_patterns_place_every_piece_once(spark):
    counts = np.array([3, 0, 5, 7, 0, 2, 1, 9])
    placed = np.zeros(8, int)
    for pattern, times in cutting_stock(counts, 8):
        assert sum((i + 1) * n for i, n in pattern) <= 8
        for i, n in pattern:
            placed[i] += n * times
    assert placed.tolist() == counts.tolist()
    pieces = spark.createDataFrame([(i % 7, 1 + i * 37 % 100) for i in range(300)], "doc_id long, length long")
    rows = pack(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == 300 and rows.groupby("sequence_id")["length"].sum().max() <= 100
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).eq(rows["offset"]).all()


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 16384, 40000):
        ids = np.minimum(rng.geometric(0.01, n), 999).astype(np.uint32)
        coder = Coder(scaled(np.bincount(ids, minlength=1000)))
        coded = coder.encode(ids)
        assert (coder.decode(n, coded["states"], coded["words"], coded["starts"]) == ids).all()


def test_archive_holds_every_id(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    write_archive(docs, f"{tmp_path}/archive", path, end=0)
    got = read_archive(spark, f"{tmp_path}/archive").toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(path)
    want = [zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in docs.collect()]
    assert sorted(zlib.crc32(x) for x in got["ids"]) == sorted(want)
    assert got["start"].tolist() == [0, *np.cumsum([len(x) // 4 for x in got["ids"]])[:-1]]


def test_language_model_prefers_what_it_read(spark, docs):
    model = language_model.train(docs)
    scored = language_model.score_texts(docs, model, {"doc_id": F.col("doc_id")}).toPandas()
    assert model.words.total == scored["n_tokens"].sum() == scored["n_known"].sum()
    assert scored["score"].sum() > scored["base_score"].sum() and np.isfinite(scored["score"]).all()
    empty = language_model.score_texts(docs, language_model.train(docs.limit(0)), {}).toPandas()
    assert np.isfinite(empty["score"]).all()


def test_language_model_reads_more_than_one_word_back(spark):
    rows = [("a x b",), ("c x d",)] * 20 + [("a x d e",), ("b a",)]
    texts = spark.createDataFrame(rows, "text string")
    asked = spark.createDataFrame([("a x b",), ("c x b",)], "text string")
    one, two, three = (language_model.train(texts, order=n) for n in (1, 2, 3))
    likely, unlikely = (r.score for r in language_model.score_texts(asked, three, {}).orderBy(F.desc("score")).collect())
    assert likely - unlikely > 1
    for model in (one, two, three):  # after any words, known or not, all words and one unknown share a whole
        v = model.words.size
        for before in ([v, v], [0, 1], [v, 2], [v + 1, 3], [4, v + 1]):
            grams = np.array([[*before, w] for w in [*range(v), v + 1]], np.uint32)[:, 3 - model.order:]
            assert abs(model.probabilities(grams).sum() - 1) < 1e-9


def test_matcher_finds_misspelled_terms():
    matcher = Matcher(["stupid ", "lowei"])
    assert matcher.find("stupid") == (0, 0) and matcher.find("stupyd") == (1, 0) and matcher.find("stupidity") is None
    assert matcher.find("loweischaft") == (0, 1) and matcher.find("table") is None
    assert [q for *_, q in matcher.hits_in('you stupid thing. He called it "a stupid idea" twice')] == [False, True]


def test_term_counts_are_handed_on_before_they_fill_memory():
    texts = [(f"common word{i} other{i}", i % 2) for i in range(200)]  # made up for the test
    batches = list(counted_terms(iter(texts), held=50))
    assert max(b.num_rows for b in batches) < 100
    total = Counter()
    for row in (r for b in batches for r in b.to_pylist()):
        total[row["term"]] += row["toxic"] + 1000 * row["clean"]
    assert total["common"] == 100 + 1000 * 100 and total["word7 "] == 1 and total["word8 "] == 1000


def test_toxicity_is_learned(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 20) + (" nasty " + sentence(rng, 3) + " horrid" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    scored = score_toxicity(labelled, learn(labelled)).toPandas()
    assert ((scored["toxicity"] >= 0.3) == (scored["toxic"] == 1)).all()


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(300, 8))
    v[7] = v[8] = v[9]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, 5).toPandas()
    for q, own in got.groupby("query_id"):
        score = v @ v[q]
        score[q] = -np.inf
        assert own.sort_values("rank")["id"].tolist() == np.lexsort((np.arange(300), -score))[:5].tolist()


def test_nearest_holds_beside_long_and_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(9000, 16))
    v[:3000] = v[0] + 0.01 * v[:3000]  # a tight cluster of a third of the rows
    v[3000] *= 10_000
    v[4000:4100] = v[4000]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = nearest(rows, lambda i: i % 100 == 0, 20).toPandas()
    assert len(got) == 90 * 20
    for q, own in got.groupby("query_id"):
        score = (v * v[q]).sum(axis=1)
        score[q] = -np.inf
        assert own.sort_values("rank")["id"].tolist() == np.lexsort((np.arange(len(v)), -score))[:20].tolist()


def test_graph_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(5000, 12))
    v[:1700] = v[0] + 0.01 * v[:1700]  # a tight cluster of a third of the rows
    v[1700] *= 10_000
    v[2000:2100] = v[2000]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(9000, None), (9100, [0.0] * 12), (9200, [float("nan")] * 12), (9300, [1.0])]
    got = nearest_by_graph(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 100 == 0, 20).toPandas()
    assert len(got) == 50 * 20
    found = 0
    for q, own in got.groupby("query_id"):
        score = (v * v[q]).sum(axis=1)
        assert np.allclose(own["score"], score[own["id"]], rtol=1e-12) and q not in set(own["id"])
        assert own.sort_values("rank")["id"].tolist() == own.sort_values(["score", "id"], ascending=[False, True])["id"].tolist()
        score[q] = -np.inf
        found += len({*np.lexsort((np.arange(len(v)), -score))[:20]} & {*own["id"]})
    assert found >= 0.9 * len(got)
    few = spark.createDataFrame(rows[:3] + rows[-4:], "vec_id long, embedding array<double>")
    assert len(nearest_by_graph(few, lambda i: i == 0, 20).collect()) == 2 and nearest_by_graph(few.limit(0), lambda i: i == 0, 20).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [(1, 1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, 1, "a", "add", '{"x": "1"}', None), (1, 2, "c", "add", "{", ["c"]), (1, 2, None, "none", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "4")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    out = {r.call_id: r for r in link_calls(calls, results, schemas).collect()}
    assert out["b"].level == 1 and out["b"].errors == [] and out["b"].line == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"4"}'
    assert out["a"].errors == ["missing y", "no integer: x"]
    assert out["c"].errors == ["arguments are not JSON", "no result", "waits for itself"] and out[None].errors[0] == "unknown tool"


def test_chats_keep_calls_with_errors(spark):
    # A chat and its calls, made up for the test.
    messages = spark.createDataFrame([(1, 1, "assistant", "Adding.")], "conv_id long, turn long, role string, text string")
    linked = spark.createDataFrame([(1, 1, 0, "a", [], "{}"), (1, 1, None, "b", ["no result"], "{}")],
                                   "conv_id long, turn long, level int, call_id string, errors array<string>, line string")
    assert {r.call_id: r.errors for r in format_chats(messages, linked).collect()} == {None: [], "a": [], "b": ["no result"]}


def test_encoder_equals_the_library():
    from tokenizers import Tokenizer

    from airlake.llm.tokenizing import encoder, read_tokenizer

    # Odd texts made up for the test: runs of white space, quotes, marks, NUL and special tokens' strings.
    texts = ["", " ", "a  b", " a\t \tb", "\n\n\nx", "it's 'tis x' y's, z'.", "ab12.5!! ('q')", "é. ó!", "<|endoftext|>. b", "a <|endoftext|> b", "x<|EndOfText|>", "a\0b c", "ΑΣ. ½!"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = f"{os.environ['TOKENIZER_DIR']}/{name}"
        library = Tokenizer.from_file(path)
        for text in texts:
            assert encoder(read_tokenizer(path)).encode(text, 7).tolist() == [*library.encode(text, add_special_tokens=False).ids, 7]
