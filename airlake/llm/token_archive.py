"""Token ids of a corpus as an entropy-coded archive that decodes in parallel.

An archive is a folder with two Parquet tables. ``frequencies`` is the one
table of token frequencies that all blocks share. Each row of ``segments``
holds neighbouring documents, coded by a range asymmetric numeral system in
blocks of BLOCK tokens. The tokens of a block are dealt to LANES interleaved
coder states. A block's checkpoint (its states, and where its words start) and
checksum let any block be decoded alone and verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.llm.tokenizing import encoder, read_tokenizer

LANES, BLOCK = 64, 1 << 14
# Documents share a segment until it holds so many tokens; a longer document has its own.
SEGMENT = 1 << 19
SCALE = 22  # frequencies of all tokens add up to 2 ** SCALE
LOW = np.uint64(1 << 31)  # coder states stay at or above this, and below 2 ** 63

DOCUMENTS = "part int, before long, doc_ids array<long>, lengths array<long>"
TOKENS = f"{DOCUMENTS}, ids binary"
SEGMENTS = f"{DOCUMENTS}, states binary, words binary, starts array<long>, checksums array<long>"


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2 ** SCALE, at least 1 for every token that occurs."""
    if not counts.any():
        return np.zeros(len(counts), np.int64)
    out = np.where(counts > 0, np.maximum(1, np.floor(counts * (2.0**SCALE / counts.sum()))), 0).astype(np.int64)
    over = int(out.sum()) - (1 << SCALE)
    for i in np.argsort(-out, kind="stable"):  # rounding differences go to the most frequent tokens
        step = min(over, int(out[i]) // 2) if over > 0 else over
        out[i] -= step
        over -= step
        if over == 0:
            break
    return out


class Coder:
    """Codes arrays of token ids by one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self._slots = None

    def encode(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        """``states`` (LANES per block), ``words`` and each block's first word, ``starts``."""
        blocks = -(-len(ids) // BLOCK)
        rows = -(-len(ids) // LANES)
        steps = [BLOCK // LANES] * (blocks - 1) + [rows - (blocks - 1) * (BLOCK // LANES)] if blocks else []
        symbols = np.full(blocks * BLOCK, int(np.argmax(self.frequency)), np.int64)
        symbols[:len(ids)] = ids
        symbols = symbols.reshape(blocks, BLOCK // LANES, LANES)
        x = np.full((blocks, LANES), LOW, np.uint64)
        words, owners = [], []
        for s in reversed(range(max(steps, default=0))):
            n = blocks if s < steps[-1] else blocks - 1
            state, symbol = x[:n], symbols[:n, s]
            f = self.frequency[symbol]
            full = state >= f << np.uint64(63 - SCALE)
            words.append(state[full].astype(np.uint32))
            owners.append(np.nonzero(full)[0])
            state = np.where(full, state >> np.uint64(32), state)
            q = state // f
            x[:n] = (q << np.uint64(SCALE)) + (state - q * f) + self.below[symbol]
        owner = np.concatenate(owners[::-1]) if owners else np.zeros(0, np.int64)
        word = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        return {"states": x, "words": word[np.argsort(owner, kind="stable")],
                "starts": np.searchsorted(np.sort(owner), np.arange(blocks))}

    def decode(self, length: int, states: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``length`` ids from blocks of which only the last may be short; any run of blocks will do."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.frequency)), self.frequency.astype(np.int64))
        blocks = len(starts)
        x, at = states.reshape(blocks, LANES).copy(), np.array(starts, np.int64)
        last = -(-(length - (blocks - 1) * BLOCK) // LANES) if blocks else 0
        out = np.empty((blocks, BLOCK // LANES, LANES), np.uint32)
        for s in range(last if blocks == 1 else BLOCK // LANES if blocks else 0):
            n = blocks if s < last else blocks - 1
            state = x[:n]
            slot = state & np.uint64((1 << SCALE) - 1)
            symbol = self._slots[slot.astype(np.int64)]
            out[:n, s] = symbol
            state = self.frequency[symbol] * (state >> np.uint64(SCALE)) + slot - self.below[symbol]
            need = state < LOW
            order = np.cumsum(need, axis=1)
            state[need] = (state[need] << np.uint64(32)) | words[(at[:n, None] + order - 1)[need]]
            at[:n] += order[:, -1]
            x[:n] = state
        return out.reshape(-1)[:length]


def _checksums(ids: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]


def tokenized(docs: DataFrame, tokenizer: str, end: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Segments of documents in ascending key order (NULL first), with their ids; each part is one range of keys."""
    spec = read_tokenizer(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = encoder(spec), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": [before], "doc_ids": pa.array([keys], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())), "ids": [np.concatenate(ids).astype("<u4").tobytes()]})

        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = tokens.encode(value.as_py(), end)
                if size and size + len(found) > SEGMENT:
                    yield segment()
                    before, keys, ids, size = before + size, [], [], 0
                keys.append(k)
                ids.append(found)
                size += len(found)
        if size:
            yield segment()

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, TOKENS)


def write_archive(docs: DataFrame, folder: str, tokenizer: str, end: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every whole text (NULL: empty) followed by the id ``end`` into a new archive."""
    tokens = stored(tokenized(docs, tokenizer, end, text, key), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                n = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                n[:len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "count"])

    counts = (tokens.select("ids").mapInArrow(count, "id long, count long")
              .groupBy("id").agg(F.sum("count").alias("count")).toPandas())  # at most one row per entry of the vocabulary
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["id"]] = counts["count"]
    frequencies = scaled(table)
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)], "id long, frequency long") \
        .coalesce(1).write.parquet(f"{folder}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row.pop("ids"), "<u4")
                coded = coder.encode(ids)
                yield pa.RecordBatch.from_pylist([row | {
                    "states": coded["states"].astype("<u8").tobytes(), "words": coded["words"].astype("<u4").tobytes(),
                    "starts": coded["starts"].tolist(), "checksums": _checksums(ids)}], schema)

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()),
                        ("starts", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64()))])
    tokens.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(f"{folder}/segments")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits each).

    A block whose ids do not match its checksum stops the job.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toPandas()
    frequencies = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    frequencies[table["id"]] = table["frequency"]
    segments = spark.read.parquet(f"{folder}/segments")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per part, of which there are as many as tasks.
    sizes = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum(length).alias("n")).collect()}
    first, total = {}, 0
    for part in sorted(sizes):
        first[part], total = total, total + sizes[part]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = coder.decode(int(ends[-1]), np.frombuffer(row["states"], "<u8"), np.frombuffer(row["words"], "<u4"), row["starts"])
                if _checksums(ids) != row["checksums"]:
                    raise ValueError(f"damaged block in part {row['part']}")
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + first[row["part"]], pa.int64()),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return segments.mapInArrow(decode, "doc_id long, start long, ids binary")
