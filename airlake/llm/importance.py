"""Importance resampling: draw the documents that read most like a target text collection.

Every document weighs the log odds of its features (runs of terms) under the
target's and the collection's own frequencies. Features fall into buckets by
their CRC-32. The checksums of a piece of text are computed over its distinct
features: those of equal length form the rows of a matrix of bytes, and one step
per column updates all of them. Random noise with a Gumbel distribution, fixed
by a document's number, turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.llm.terms import Terms, pieces, split_terms

# Features of more bytes are so rarely of equal length that each has its checksum computed alone.
LONG = 64
_NOISE = 1 << 32


def _crc_steps() -> np.ndarray:
    """What each value of the low byte adds to a reflected CRC-32 (polynomial 0xEDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every stretch ``data[start:start + length]``."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        length = int(lengths[rows[0]])
        if length > LONG:
            out[rows] = [zlib.crc32(data[s:s + length]) for s in starts[rows].tolist()]
            continue
        matrix = data[starts[rows] + np.arange(length)[:, None]]  # one row per place, one column per feature
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for letters in matrix:
            crc = _STEPS[(crc ^ letters) & 0xFF] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def feature_buckets(terms: Terms, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to ``width`` consecutive terms of a text, joined by blanks."""
    term = terms.encoded().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(terms.texts) - 1), np.diff(terms.texts))
    at, code, found = np.arange(len(term)), term, []
    for n in range(1, width + 1):
        if n > 1:
            whole = at + n <= terms.texts[text[at] + 1]
            at, code = at[whole], code[whole]
            code = np.unique(code * (len(term) + 1) + term[at + n - 1], return_inverse=True)[1]
        if not len(at):
            break
        one = np.zeros(code.max() + 1, np.int64)
        one[code] = at  # a place where each distinct feature stands
        crc = checksums(terms.data, terms.starts[one], terms.starts[one + n] - 1 - terms.starts[one])
        found.append((text[at], (crc.astype(np.int64) % buckets)[code]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Features per bucket over all rows of ``texts``, a frame of one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, 0):
            total += np.bincount(feature_buckets(split_terms(piece.column(0)), width, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # One row per bucket at most.
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log odds of each bucket under the target against the collection, one feature added to each."""
    own_all, target_all = int(own.sum()) + len(own), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * own_all / ((s + 1) * target_all))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, width: int = 1, buckets: int = 10_000, least: int = 20,
             seed: int = 2024, text: str = "text", key: str = "doc_id", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least`` terms, those most like ``target`` likeliest.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is
    1 for the highest score and NULL for documents not drawn. Equal scores go to the smaller number.
    A NULL text has no features. Repeated rows are separate documents; documents without a
    number share one noise value and come after others of equal score. Join by ``doc_id`` to get the texts.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    gain = gains(bucket_counts(rows.select("text"), width, buckets),
                 bucket_counts(target.select(F.col(f"`{target_text}`").cast("string")), width, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            terms = split_terms(piece.column(1))
            owner, bucket = feature_buckets(terms, width, buckets)
            n = np.bincount(owner, minlength=len(piece))
            weight = np.zeros(len(piece), np.int64)
            np.add.at(weight, owner, gain[bucket])
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, (np.diff(terms.texts), n, weight))],
                                             names=["doc_id", "n_terms", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(_NOISE)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = rows.mapInArrow(weigh, "doc_id long, n_terms long, n_features long, weight long").select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_terms") >= least).alias("eligible"))
    return ranked(stored(scored, "importance-scores"), percent)  # else finding the ranges of scores would read all texts once more


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the best ``percent`` of the eligible rows from 1, over ranges of scores instead of in one task."""
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
    # The numbering counts the rows of each sorted part from 0, with the part's number above bit 33.
    placed = stored(scored.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
                    "importance")
    part = F.shiftright("place", 33)
    sizes = {r["part"]: (r["n"], r["eligible"]) for r in placed.groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).collect()}  # one row per part
    drawn = percent * sum(e for _, e in sizes.values()) // 100
    before, total = [0] * (max(sizes, default=0) + 1), 0
    for p in sorted(sizes):
        before[p], total = total, total + sizes[p][0]
    rank = F.get(F.lit(np.array(before)), part.cast("int")) + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
