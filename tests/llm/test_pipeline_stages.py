"""What the pipeline's filtering stages keep. All documents are made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_near_duplicates_are_told_apart_by_their_text(spark):
    rng = random.Random(2)

    def text():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80))

    same, twice, other = text(), text(), text()
    near = same.rsplit(" ", 1)[0] + " end"
    rows = [(5, same), (3, near), (None, same), (7, twice), (7, other), (9, None), (10, ""), (11, None), (12, text()), (12, None)]
    rows += [(20, other)] * 3
    docs = spark.createDataFrame([(*r, "en", "s", 0, "p", "t") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, place string, toxicity string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert found == sorted([(3, near), (7, twice), (7, other), (9, None), (10, ""), (11, None), (12, rows[8][1]), (12, None)], key=repr)
    labels = spark.createDataFrame([(3, 0), (5, 0)], "doc_id long, toxic int")
    folder = tempfile.mkdtemp(prefix="airlake-labels-")
    labels.write.parquet(f"{folder}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and clean.count() == docs.count() and {r.toxicity for r in clean.collect()} == {"t"}
