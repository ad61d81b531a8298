"""Pack documents' tokens into sequences of equal capacity as a cutting-stock problem.

A document gives whole sequences and one remaining piece. The remaining pieces
are counted by length class. Column generation solves the linear program over
patterns (how many pieces of each class share a sequence), with a knapsack
dynamic program finding each next pattern. The rounded patterns are then
assigned to the pieces by their rank within their class, in joins on that rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.llm.tokenizing import encoder, read_tokenizer

# Length classes of a sequence: a piece counts as long as the longest of its class.
CLASSES = 256
# Pieces of one class that one task ranks.
RANKED = 100_000
PRICING_ROUNDS = 4000
# Stop when no pattern improves the number of sequences by more than this share.
GAP = 1e-3

Pattern = tuple[tuple[int, int], ...]  # (class, pieces of it)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pieces that fit: value and pieces per class; class i is i + 1 units long."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        options = values[:room] + best[room - 1::-1][:len(values[:room])]
        i = int(np.argmax(options))
        if options[i] > best[room - 1] + 1e-12:
            best[room], choice[room] = options[i], i
        else:
            best[room] = best[room - 1]
    pieces, room = np.zeros(len(values)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pieces[choice[room]] += 1
            room -= choice[room] + 1
    return float(best[capacity]), pieces


def cutting_stock(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and how often each is used, so that every piece has a place.

    ``counts[i]`` pieces are i + 1 units long. Fractions of the linear program's
    solution are rounded down; what they leave is packed longest first.
    """
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    sizes, demand = used + 1, counts[used].astype(float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse, amount = np.diag(1 / np.diag(columns)), demand / np.diag(columns)
    for _ in range(PRICING_ROUNDS):
        prices = inverse.sum(axis=0)  # every sequence costs 1
        values = np.full(capacity, -1.0)
        values[used] = prices
        value, pieces = best_pattern(values, capacity)
        if value <= 1 + GAP:
            break
        entering = pieces[used]
        direction = inverse @ entering
        ratios = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(np.argmin(ratios))
        step = ratios[leaving]
        amount = np.maximum(amount - step * direction, 0)
        amount[leaving] = step
        columns[:, leaving] = entering
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    times = np.floor(amount + 1e-6).astype(np.int64)
    while ((left := demand - columns @ times) < -0.5).any():  # rounding errors of the solution
        times[int(np.argmax(times * (columns[left < -0.5].sum(axis=0) > 0)))] -= 1
    out: Counter[Pattern] = Counter()
    for column, n in zip(columns.T, times):
        if n:
            out[tuple((int(used[i]), int(column[i])) for i in np.flatnonzero(column))] += int(n)
    rest = np.zeros(capacity, np.int64)
    rest[used] = np.rint(left)
    while rest.any():
        room, own = capacity, Counter()
        for i in np.flatnonzero(rest)[::-1]:
            if n := min(int(rest[i]), room // (int(i) + 1)):
                own[int(i)] = n
                rest[i] -= n
                room -= n * (int(i) + 1)
        out[tuple(sorted(own.items()))] += 1
    return sorted(out.items())


def token_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's ids with the id ``end``, cut at multiples of ``capacity``.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit integers) and ``doc_tokens``. NULL counts as the empty text.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        for batch in batches:
            rows = []
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(value.as_py(), end).astype("<u4")
                rows += [(k, i, min(capacity, len(ids) - i), zlib.crc32(ids[i:i + capacity].tobytes()), len(ids))
                         for i in range(0, len(ids), capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return (docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
            .mapInArrow(run, ", ".join(f"{n} long" for n in names)))


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every piece (1 to ``capacity`` tokens long) its ``sequence_id`` and ``offset`` there.

    Pieces follow each other in a sequence without gaps. The same pieces give the
    same result; equal rows are separate pieces.
    """
    unit = max(1, -(-capacity // CLASSES))
    room = capacity // unit
    size: Column = F.least(F.ceil(F.col(length) / unit), F.lit(room)) - 1
    own = pieces.columns
    order = F.xxhash64(*own)
    sized = stored(pieces.withColumn("_class", size.cast("int")).withColumn("_order", order), "pieces")
    counts = np.zeros(room, np.int64)
    for r in sized.groupBy("_class").count().collect():  # one row per class
        counts[r["_class"]] = r["count"]
    places, first = [], 0
    taken = [0] * room
    for pattern, times in cutting_stock(counts, room):
        for i, n in pattern:
            places.append((i, taken[i], taken[i] + n * times, n, first))
            taken[i] += n * times
        first += times
    spark = pieces.sparkSession
    # Both tables grow with the classes and with one row per RANKED pieces, not with the pieces.
    splits = F.broadcast(spark.createDataFrame([(i, int(-(-n // RANKED))) for i, n in enumerate(counts) if n], "_class int, _splits int"))
    dealt = sized.join(splits, "_class").withColumn("_split", F.pmod("_order", "_splits").cast("int"))
    offsets, seen = [], [0] * room
    for r in sorted(dealt.groupBy("_class", "_split").count().collect()):
        offsets.append((r["_class"], r["_split"], seen[r["_class"]]))
        seen[r["_class"]] += r["count"]
    ranks = Window.partitionBy("_class", "_split").orderBy("_order", *own)
    ranked = (dealt.join(F.broadcast(spark.createDataFrame(offsets, "_class int, _split int, _before long")), ["_class", "_split"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(ranks) - 1))
    place = F.broadcast(spark.createDataFrame(places, "_class int, _from long, _to long, _each long, _first long"))
    placed = (ranked.join(place, (ranked["_class"] == place["_class"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
              .withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    before = Window.partitionBy("sequence_id").orderBy("_rank", place["_class"]).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum(length).over(before) - F.col(length)).select(*own, "sequence_id", "offset")
