"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Two documents whose shingle sets are similar share at least k tokens of their
prefixes, where a prefix has k - 1 tokens beyond the shortest one that works.
Each document picks its own k by the estimated cost of its candidates: where
the shortest prefix would meet many documents, a longer one that must match
several times leaves fewer to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.hashing import scramble, word_hashes
from airlake.llm.set_join import CELLS, comparable, components, overlap_needed, similar
from airlake.llm.storage import stored, stored_alone

WORDS, PERCENT = 5, 80
# Most prefix tokens that a document may ask its partners to share, and what verifying
# a candidate costs against looking one up.
MATCHES, VERIFYING = 4, 20.0


# Bits of a set's parity mark: bit i tells whether the set has an odd number of hashes of kind i.
PARITY = 512


def parity(own: np.ndarray) -> np.ndarray:
    odd = np.bincount((own >> np.uint64(20)).astype(np.int64) % PARITY, minlength=PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes; a shorter text is one shingle, one without words has none."""
    hashes, at = word_hashes(column)
    for a, b in zip(at, at[1:]):
        own = hashes[a:b]
        count = max(len(own) - width + 1, min(len(own), 1))
        total = np.zeros(count, np.uint64)
        for k in range(min(width, len(own))):
            total = scramble(total * np.uint64(3) + own[k:k + count])
        yield np.unique(total)


def shingle_sets(docs: DataFrame, words: int, percent: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's shingle set: its size ``n``, its mark ``set``, tokens in rarity order, prefix length and matches asked for."""
    given = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(CELLS, np.int64), set()
        for batch in batches:
            for own in shingles(batch.column(0), words):
                if (mark := hash(own.tobytes())) not in seen:  # copies say nothing about rarity
                    seen.add(mark)
                    total += np.bincount((own & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "count"])

    cells = np.zeros(CELLS, np.int64)
    for r in given.select("text").mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("n")).collect():
        cells[r["cell"]] = r["n"]
    typical = max(float(np.median(cells)), 1.0)  # a cell's load without a frequent token

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                rows = []
                for own in shingles(part.column(1), words):
                    load = cells[(own & np.uint64(CELLS - 1)).astype(np.int64)]
                    # Loads within twice the typical one tell nothing; there the hash decides.
                    order = np.lexsort((own, np.where(load > 2 * typical, load, 0)))
                    own, load = own[order], np.maximum(load[order] / typical, 1.0)
                    n = len(own)
                    shortest = n - -(-percent * n // 100) + 1 if n else 0
                    best = 0, 0.0
                    for k in range(1, MATCHES + 1):
                        if shortest + k - 1 > n:
                            break
                        met = float(load[:shortest + k - 1].sum())
                        cost = met + VERIFYING * (met - shortest) / k**2
                        if k == 1 or cost < best[1]:
                            best = k, cost
                    mark = int(np.bitwise_xor.reduce(scramble(own + np.uint64(7)))) ^ n if n else 0
                    rows.append((n, mark - (1 << 64) if mark >> 63 else mark, (own >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                 max(shortest + best[0] - 1, 0), best[0], parity(own)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.list_(pa.int32())), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32()),
                     pa.array(columns[5], pa.list_(pa.int64()))],
                    names=["doc_id", "n", "set", "tokens", "prefix", "matches", "parity"])

    return given.mapInArrow(build, "doc_id long, n long, set long, tokens array<int>, prefix int, matches int, parity array<long>")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links reach, its own included.

    Documents link when their shingle sets have a Jaccard similarity of ``percent``
    or more. A document without words links with nothing. Rows that repeat a
    doc_id share its component; a NULL doc_id has none of its own.
    """
    return stored_alone(lambda: _groups(shingle_sets(docs, words, percent, text, key), percent), "document-groups")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """The groups of shingle sets; reads tables that it stores on the way."""
    sets = stored(sets, "shingle-sets")
    # Copies of one set are one class, known by its smallest doc_id.
    classes = stored(sets.where("n > 0").groupBy("set", "n").agg(F.min("doc_id").alias("id")), "classes")
    named = sets.select(F.col("doc_id").alias("id"), "tokens", "n")

    postings = (sets.select("doc_id", "set", "n", "matches", F.slice("tokens", 1, F.col("prefix")).alias("tokens"))
                .join(classes, ["set", "n"]).where("doc_id = id")
                .select("id", "n", "matches", F.explode("tokens").alias("token")))
    # Aggregated before the shuffle, so a token of very many documents costs one row per task.
    shared = postings.groupBy("token").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    postings = stored(postings.join(shared, "token"), "prefixes")

    # Linking each document to the first or last of its tokens, whichever it meets most often,
    # joins most groups without meeting all pairs.
    ends = (postings.select("id", F.explode(F.array("first", "last")).alias("end")).where("id <> end")
            .groupBy("id", "end").count().groupBy("id").agg(F.max_by("end", F.struct("count", "end")).alias("end")))
    ends = ends.select(F.greatest("id", "end").alias("a"), F.least("id", "end").alias("b")).distinct()
    stars = stored_alone(lambda: similar(ends, named, percent), "stars")
    groups = stored_alone(lambda: components(stars), "groups")

    # What is left: pairs of different groups that share as many prefix tokens as the less demanding asks for.
    grouped = postings.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    marks = sets.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").groupBy("doc_id").agg(F.max("parity").alias("parity"))
    open_ = stored(grouped.join(mixed.select("token"), "token").join(marks.withColumnRenamed("doc_id", "id"), "id")
                   .select("token", "id", "n", "matches", "component", "parity"), "open")
    x, y = open_.alias("x"), open_.alias("y")
    # Sets differ in at least as many shingles as their marks in bits.
    differ = F.aggregate(F.zip_with("x.parity", "y.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    allowed = F.col("x.n") + F.col("y.n") - 2 * overlap_needed(F.col("x.n"), F.col("y.n"), percent)
    pairs = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                    & comparable(F.col("x.n"), F.col("y.n"), percent) & (differ <= allowed))
             .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
             .agg(F.count("*").alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("asked")).where("shared >= asked"))
    found = components(stars.union(similar(pairs.select("a", "b"), named, percent)))
    by_class = classes.join(found, "id", "left").select("set", "n", F.coalesce("component", "id").alias("component"))
    return (sets.select("doc_id", "n", "set").join(by_class, ["set", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
