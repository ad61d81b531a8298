"""How many pairs of lines are compared word by word, and what lies on disk meanwhile."""

from __future__ import annotations

import random
from pathlib import Path

from airlake.llm import line_dedup
from airlake.sources.workspace import shared_folder


def test_long_lines_that_differ_are_told_apart_by_their_marks(spark, monkeypatch):
    # Lines made up for the test: 150 of 600 words each, so that any two share many words but are not similar.
    pick = random.Random(1)
    rows = [(i, " ".join(pick.sample([f"w{k}" for k in range(600)], 150))) for i in range(200)]
    compared = []
    verify = line_dedup.similar

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return verify(pairs, sets, percent)

    monkeypatch.setattr(line_dedup, "similar", counted)
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(compared) < len(rows)


def test_rare_words_lie_on_disk_once_while_lines_are_compared(spark, monkeypatch):
    # Lines made up for the test: all differ, but for one that comes again with a word more.
    rows = [(i, " ".join(f"w{i * 7 + k}" for k in range(12))) for i in range(60)]
    rows.append((60, f"{rows[5][1]} more"))
    folders, tables = lambda: set(Path(shared_folder(spark), "airlake").glob("*")), []
    before, compare = folders(), line_dedup.in_rounds

    def watched(build, name, *rest):
        if name == "partners":
            written = [spark.read.parquet(str(f)) for f in folders() - before]
            tables.extend(t for t in written if "prefix" in t.columns and not t.isEmpty())
        return compare(build, name, *rest)

    monkeypatch.setattr(line_dedup, "in_rounds", watched)
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("id.key").collect()
    assert [r.key for r in found] == [60]
    assert len(tables) == 1
