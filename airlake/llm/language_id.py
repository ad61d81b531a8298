"""Language identification by rank-order profiles.

A language's profile lists its most frequent runs of letters, most frequent
first. A text gets a profile of its own, and the language with the smallest
out-of-place distance: the sum, over the text's runs, of how far apart their
ranks lie, where a run missing from the language's profile counts as far as can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.hashing import scramble
from airlake.llm.terms import pieces

# Letters of the longest run, runs of a profile, and bits of a run's number.
LONGEST, RANKS, BITS = 4, 400, 40
# Bytes of text worked on at a time, and different runs counted before they are handed on.
PIECE, HELD = 1 << 20, 1 << 21
# Texts that a language's profile is learned from at most.
LABELLED = 20_000
UNKNOWN = "und"


def _letters(codes: np.ndarray) -> np.ndarray:
    """Each code point in lower case, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table[codes]


def letter_runs(column: pa.Array) -> np.ndarray:
    """Every run of 1 to LONGEST letters of every text, as ``text << BITS | number of the run``, unordered.

    Runs stay inside a word, whose beginning and end count as a letter each.
    """
    texts = ["" if t is None else t for t in column.to_pylist()]
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint64)
    letters = _letters(codes)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in texts]) << np.uint64(BITS)
    keep = letters > 0
    keep[1:] |= keep[:-1]  # one blank after each word
    letters, owner = np.append(np.uint32(0), letters[keep]), np.append(np.uint64(0), owner[keep])
    blank = letters == 0
    number, out = np.zeros(len(letters), np.uint64), []
    inner = np.zeros(len(letters), bool)  # whether a run has a blank after its first place
    for n in range(1, min(LONGEST, len(letters)) + 1):
        size = len(letters) - n + 1
        number = number[:size] * np.uint64(0x110001) + letters[n - 1:] + np.uint64(1)
        inner = inner[:size]
        good = ~inner if n > 1 else ~blank
        # A run belongs to the text of its last place: the blank before a text's first word is the previous one's.
        out.append(owner[n - 1:][good] | scramble(number[good]) >> np.uint64(64 - BITS))
        if n > 1:
            inner = inner | blank[n - 1:]
    return np.concatenate(out)


def text_profiles(column: pa.Array, ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, rank) of the ``ranks`` most frequent runs of every text; runs of equal count share their mean rank."""
    runs, count = np.unique(letter_runs(column), return_counts=True)
    text = (runs >> np.uint64(BITS)).astype(np.int64)
    order = np.lexsort((-count, text))
    text, count, runs = text[order], count[order], runs[order]
    place = np.arange(len(runs)) - np.searchsorted(text, text)
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (count[1:] != count[:-1])]) if len(runs) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(runs)))
    rank = np.repeat(place[first] + (size - 1) / 2, size)
    keep = place < ranks
    return text[keep], (runs[keep] & np.uint64((1 << BITS) - 1)).astype(np.int64), np.minimum(rank[keep], ranks - 1)


@dataclass(frozen=True)
class Profiles:
    """How every known run ranks in every language's profile; the last column stands for runs of no profile."""

    languages: tuple[str, ...]
    runs: np.ndarray
    ranks: np.ndarray  # one row per language; what a profile lacks has the rank RANKS


def learn_profiles(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", most: int = LABELLED) -> Profiles:
    """Profiles of all languages named by ``label``; rows without a text or label teach nothing.

    Of a language with more than ``most`` rows, about so many are used, chosen by a hash of ``key``.
    """
    rows = labelled.select(F.make_valid_utf8(F.col(f"`{text}`").cast("string")).alias("text"), F.col(f"`{label}`").cast("string").alias("label"),
                           F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(1 << 30)).alias("place")).where("text IS NOT NULL AND label IS NOT NULL")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return Profiles((), np.zeros(0, np.int64), np.zeros((0, 1)))
    number = F.array_position(F.lit(languages), F.col("label")).cast("long") - 1
    bound = F.get(F.lit([min(1 << 30, most * (1 << 30) // sizes[x]) for x in languages]), number.cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def found() -> pa.RecordBatch:
            columns = keys >> np.uint64(BITS), keys & np.uint64((1 << BITS) - 1), n
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["language", "run", "n"])

        for piece in pieces(batches, 1, PIECE):
            runs = letter_runs(piece.column(1))
            language = piece.column(0).to_numpy().astype(np.uint64)[runs >> np.uint64(BITS)]
            new, times = np.unique(language << np.uint64(BITS) | runs & np.uint64((1 << BITS) - 1), return_counts=True)
            keys, same = np.unique(np.append(keys, new), return_inverse=True)
            n = np.bincount(same, np.append(n, times)).astype(np.int64)
            if len(keys) > HELD:
                yield found()
                keys, n = keys[:0], n[:0]
        yield found()

    order = Window.partitionBy("language").orderBy(F.desc("n"), "run")
    top = (rows.where(F.col("place") < bound).select(number.alias("language"), "text").mapInArrow(count, "language long, run long, n long")
           .groupBy("language", "run").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < RANKS).collect())
    runs = np.unique(np.array([r["run"] for r in top], np.int64))
    ranks = np.full((len(languages), len(runs) + 1), float(RANKS))
    for r in top:
        ranks[r["language"], np.searchsorted(runs, r["run"])] = r["rank"]
    return Profiles(tuple(languages), runs, ranks)


def nearest_profiles(column: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """(language number, nearness) of every text; -1 and 0 for texts without letters."""
    text, run, rank = text_profiles(column, RANKS)
    if not len(text) or not profiles.languages:
        return np.full(len(column), -1), np.zeros(len(column))
    at = np.searchsorted(profiles.runs, run)
    at[at == len(profiles.runs)] = 0
    at[profiles.runs[at] != run] = len(profiles.runs)
    distance = np.stack([np.bincount(text, np.where(own[at] == RANKS, RANKS, np.abs(own[at] - rank)), minlength=len(column))
                         for own in profiles.ranks])
    farthest = np.bincount(text, minlength=len(column)) * RANKS
    near = 1 - distance.min(axis=0) / np.maximum(farthest, 1)
    return np.where(farthest > 0, distance.argmin(axis=0), -1), np.where(farthest > 0, near, 0.0)


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of ``language`` and ``score`` (0: nothing in common with its profile, 1: the same ranks) for every whole text.

    NULL texts and texts without letters get the language ``und`` and the score 0, as does every text if nothing
    was learned. Of equally near languages the first by code point is taken.
    """
    names = pa.array([*profiles.languages, UNKNOWN])

    def run(column: pa.Array) -> pa.Array:
        found = [nearest_profiles(p.column(0), profiles) for p in pieces([pa.RecordBatch.from_arrays([column], names=["text"])], 0, PIECE)]
        number, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0))
        language = names.take(pa.array(np.where(number < 0, len(names) - 1, number)))
        return pa.StructArray.from_arrays([language, pa.array(score)], names=["language", "score"])

    return F.arrow_udf(run, "language string, score double")(F.make_valid_utf8(text.cast("string")))
