"""Interpolated modified Kneser-Ney model of n-grams, counted in Spark and read by memory map.

Words are first counted by hash; a word's rank among the sorted hashes is its
number. N-grams of the highest order are then counted as rows of word numbers,
dealt to shards by a 64-bit hash of the whole n-gram, so no frequent word or
context falls to one shard. Each order's distinct n-grams give the order below
its counts: in how many ways an n-gram is preceded. Every shard is one file of
sorted hashes with its counts in a folder that all workers mount; writing a
shard again gives the same file, so a lost executor costs only its tasks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.hashing import scramble, word_hashes
from airlake.llm.storage import stored, tidy
from airlake.sources.workspace import run_folder

END = np.uint64(0x656E64)
ORDER = 3
# Tokens whose n-grams one shard holds, and the fewest shards.
SHARD, SHARDS = 1 << 21, 32
# Tokens a task counts before it hands the counts on.
BUFFER = 1 << 22
BLOCK = "shard int, keys binary, counts binary"


def mounted(folder: str) -> str:
    """The local path of a folder that all workers mount; memory maps need one."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's folder must be mounted on every worker, not {url.scheme}://")
    return url.path


def write_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """One .npy file per array, each put in place whole; a repeated task replaces it with the same bytes."""
    os.makedirs(folder, exist_ok=True)
    for part, values in arrays.items():
        part_name = f"{folder}/{name}.{part}.npy"
        new = f"{part_name}.{uuid.uuid4().hex}"
        with open(new, "wb") as out:
            np.save(out, values)
        os.replace(new, part_name)


def read_array(folder: str, name: str, part: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.{part}.npy", mmap_mode="r")


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    if counts is None:
        keys, n = np.unique(keys, return_counts=True)
        return keys, n.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def blocks(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows (shard, keys, counts) of runs with equal shard; ``shards`` must ascend."""
    cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
    ends = [*cuts[1:], len(shards)] if len(cuts) else []
    return pa.RecordBatch.from_arrays(
        [pa.array([int(shards[a]) for a in cuts], pa.int32()),
         pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)], pa.binary())],
        names=["shard", "keys", "counts"])


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table.column(column).to_pylist()] or [np.zeros(0, kind)])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with END after each text, and where each text starts."""
    hashes, at = word_hashes(column)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def counted(emit: Callable[[np.ndarray], pa.RecordBatch], keys_of: Callable[[pa.Array], np.ndarray]):
    """A task that gathers keys of its texts and hands on their counts a buffer at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                held.append(keys_of(batch.column(0).slice(low, 1024)))
                size += len(held[-1])
                if size >= BUFFER:
                    yield emit(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield emit(np.concatenate(held))

    return run


@dataclass(frozen=True)
class Vocabulary:
    """Words by number: shards of sorted hashes with token counts. The number after the last word stands for a text's start."""

    folder: str
    offsets: tuple[int, ...]  # number of the first word of each shard, then the number of words
    total: int  # tokens
    texts: int

    @property
    def size(self) -> int:
        return self.offsets[-1]

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(len(self.offsets) - 1)) >> np.uint64(32)

    def load(self) -> tuple[np.ndarray, np.ndarray]:
        """All hashes and counts in order (joined once per folder into two mapped files)."""
        return read_array(self.folder, "words", "hash"), read_array(self.folder, "words", "count")

    def numbers(self, hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Each hash's word number, -1 for unknown words."""
        distinct, back = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(known, distinct)
        hit = np.asarray(known[np.minimum(at, max(len(known) - 1, 0))] == distinct) if len(known) else np.zeros(len(distinct), bool)
        return np.where(hit, at, -1)[back]


def _parts(df: DataFrame) -> int:
    """Shards: a few for each shuffle partition, so that their loads even out."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _place(folder: str, name: str, sizes: list[int], kinds: dict[str, type]) -> None:
    """Empty files of the joined length, which tasks fill shard by shard."""
    os.makedirs(folder, exist_ok=True)
    for part, kind in kinds.items():
        np.lib.format.open_memmap(f"{folder}/{name}.{part}.npy", "w+", np.dtype(kind), (sum(sizes),)).flush()


def _fill(folder: str, source: str, name: str, sizes: list[int], kinds: list[str], spark) -> None:
    """Copy shard files into their places of the joined files, one task per shard."""
    starts = np.concatenate([[0], np.cumsum(sizes)]).tolist()

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                if sizes[shard]:
                    for part in kinds:
                        out = np.load(f"{folder}/{name}.{part}.npy", mmap_mode="r+")
                        out[starts[shard]:starts[shard + 1]] = read_array(folder, f"{source}-{shard}", part)
                        out.flush()
                        del out
            yield batch

    spark.range(0, len(sizes), 1, min(len(sizes), 64)).mapInArrow(copy, "id long").write.format("noop").mode("overwrite").save()


def learn_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    """Count every token of the one text column of ``texts``."""
    shards = _parts(texts)

    def emit(keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = tally(keys)
        return blocks(((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32), keys, counts)

    def merge(key, table):
        shard = key[0].as_py()
        keys, counts = tally(joined(table, "keys", np.uint64), joined(table, "counts", np.uint32).astype(np.int64))
        write_arrays(folder, f"vocabulary-{shard}", hash=keys, count=counts)
        ends = counts[np.searchsorted(keys, END)] if END in keys else 0
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())], "texts": [int(ends)]})

    rows = (texts.mapInArrow(counted(emit, lambda column: tokens(column)[0]), BLOCK)
            .groupBy("shard").applyInArrow(merge, "shard int, words long, tokens long, texts long").collect())
    sizes = [0] * shards
    for r in rows:
        sizes[r["shard"]] = r["words"]
    _place(folder, "words", sizes, {"hash": np.uint64, "count": np.int64})
    _fill(folder, "vocabulary", "words", sizes, ["hash", "count"], texts.sparkSession)
    return Vocabulary(folder, tuple(np.concatenate([[0], np.cumsum(sizes)]).tolist()),
                      sum(r["tokens"] for r in rows), sum(r["texts"] for r in rows))


def discounts(n: list[int]) -> tuple[float, float, float]:
    """What counts of 1, 2 and more give up, from how many keys have counts 1 to 4."""
    if not (n[0] and n[1]):
        return 0.5, 0.75, 0.75  # too few to estimate
    y = n[0] / (n[0] + 2 * n[1])
    one, two = 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1]
    three = 3 - 4 * y * n[3] / n[2] if n[2] else two
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in ((1, one), (2, two), (3, three)))


def grams_of(word: np.ndarray, at: np.ndarray, order: int, start: int) -> np.ndarray:
    """A row for each token: the ``order`` - 1 tokens before it in its text, filled up with ``start``, and itself."""
    place = np.arange(len(word)) - np.repeat(at[:-1], np.diff(at))
    out = np.full((len(word), order), start, np.uint32)
    for back in range(min(order, len(word))):
        out[back:, order - 1 - back] = np.where(place[back:] >= back, word[:len(word) - back], start)
    return out


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every row of word numbers; 0 for rows without words."""
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = scramble(out * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1))
    return out


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, where each first stood, and their summed counts (numbers or rows of them)."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[first], order[first], np.add.reduceat(counts[order], first, axis=0)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the few numbers beside them."""

    words: Vocabulary
    shards: int
    filled: frozenset[str]  # shards that have files
    discounts: tuple[tuple[float, float, float], ...]  # of each order from 1

    @property
    def order(self) -> int:
        return len(self.discounts)

    def find(self, kind: str, hashes: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` numbers kept for each hash, zeros for unknown ones. Shards are mapped only while they are read."""
        asked, back = np.unique(hashes, return_inverse=True)
        out = np.zeros((len(asked), width), np.int64)
        cuts = np.searchsorted(shard_of(asked, self.shards), np.arange(self.shards + 1))
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            name = f"{kind}-{shard}"
            if a < b and name in self.filled:
                have, n = read_array(self.words.folder, name, "hash"), read_array(self.words.folder, name, "count")
                at = np.minimum(np.searchsorted(have, asked[a:b]), len(have) - 1)
                hit = have[at] == asked[a:b]
                out[a:b][hit] = n[at[hit]].reshape(-1, width)
        return out[back]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of each row's last word after the words before it."""
        p = np.full(len(grams), 1 / (self.words.size + 1))  # an equal share for every word and one unknown
        for k, discount in enumerate(self.discounts, 1):
            own = grams[:, self.order - k:]
            n = self.find(f"grams{k}", gram_hashes(own), 1)[:, 0]
            context = self.find(f"contexts{k}", gram_hashes(own[:, :-1]), 4)
            kept = n - np.array([0, *discount])[np.minimum(n, 3)]
            p = np.where(context[:, 0] > 0, (kept + context[:, 1:] @ np.array(discount) * p) / np.maximum(context[:, 0], 1), p)
        return p

    def scorer(self) -> Callable[[pa.Array], dict[str, np.ndarray]]:
        """Scores texts by the mapped arrays; opened once per task."""
        v = self.words.size
        known, count = self.words.load()

        def score(column: pa.Array) -> dict[str, np.ndarray]:
            hashes, at = tokens(column)
            word = self.words.numbers(hashes, known)
            seen = word >= 0
            c = np.where(seen, count[np.maximum(word, 0)], 0) if v else np.zeros(len(word))
            p = self.probabilities(grams_of(np.where(seen, word, v + 1), at, self.order, v))
            base = np.log10((c + 0.5) / (self.words.total + 0.5 * (v + 1)))
            total = lambda x: np.add.reduceat(x, at[:-1]) if len(at) > 1 else np.zeros(0)
            return {"n_tokens": np.diff(at), "n_known": total(seen.astype(np.int64)), "base_score": total(base), "score": total(np.log10(p))}

        return score


def train(texts: DataFrame, text: str = "text", order: int = ORDER) -> NgramModel:
    """Learn n-grams of up to ``order`` words from every whole text; NULL counts as empty, and every text ends with an end token.

    Without any text the model gives every token the same probability.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    spark = texts.sparkSession
    folder = mounted(run_folder(spark, "ngrams"))
    column = texts.select(F.col(f"`{text}`").cast("string").alias("text"))
    words = learn_vocabulary(column, folder)
    v, shards = words.size, max(SHARDS, -(-words.total // SHARD))
    if v + 2 > 1 << 32:
        raise ValueError("over 2 ** 32 distinct words do not fit the word numbers")

    def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _ = words.load()

        def grams(column: pa.Array) -> np.ndarray:
            hashes, at = tokens(column)
            return grams_of(words.numbers(hashes, known), at, order, v)

        def emit(grams: np.ndarray) -> pa.RecordBatch:
            hashes, first, counts = summed(gram_hashes(grams), np.ones(len(grams), np.int64))
            return blocks(shard_of(hashes, shards), grams[first], counts)

        yield from counted(emit, grams)(batches)

    def merge(k: int):
        """Write a shard of order ``k``; hand on how many n-grams have counts 1 to 4 (field 0), what follows each
        context (field 1: all, and words with counts 1, 2, more) and the n-grams of the order below (field 2)."""

        def run(key, table):
            shard = key[0].as_py()
            grams = joined(table, "keys", np.uint32).reshape(-1, k)
            hashes, first, counts = summed(gram_hashes(grams), joined(table, "counts", np.uint32).astype(np.int64))
            grams = grams[first]
            write_arrays(folder, f"grams{k}-{shard}", hash=hashes, count=_small(counts))
            kinds = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
            follow = np.column_stack([counts, counts == 1, counts == 2, counts >= 3]).astype(np.int64)
            context, _, follow = summed(gram_hashes(grams[:, :-1]), follow)
            out = [(0, blocks(np.array([shard]), kinds[None], np.zeros(1))), (1, blocks(shard_of(context, shards), context, follow))]
            if k > 1:
                below, first, ways = summed(gram_hashes(grams[:, 1:]), np.ones(len(grams), np.int64))
                out.append((2, blocks(shard_of(below, shards), grams[first, 1:], ways)))
            return pa.concat_tables([pa.Table.from_batches([rows]).append_column("field", pa.array([field] * rows.num_rows, pa.int32()))
                                     for field, rows in out])

        return run

    def gather(k: int):
        def run(key, table):
            shard = key[0].as_py()
            hashes, _, follow = summed(joined(table, "keys", np.uint64), joined(table, "counts", np.uint32).reshape(-1, 4).astype(np.int64))
            write_arrays(folder, f"contexts{k}-{shard}", hash=hashes, count=_small(follow))
            return pa.table({"shard": pa.array([shard], pa.int32())})

        return run

    filled, found = set(), []
    rows = column.mapInArrow(count_task, BLOCK)
    with tidy(spark):
        for k in range(order, 0, -1):
            merged = stored(rows.groupBy("shard").applyInArrow(merge(k), f"{BLOCK}, field int"), "ngram-counts")
            kinds = np.zeros(4, np.int64)
            for r in merged.where("field = 0").collect():
                kinds += np.frombuffer(r["keys"], np.int64)
                filled.add(f"grams{k}-{r['shard']}")
            contexts = merged.where("field = 1").select("shard", "keys", "counts").groupBy("shard").applyInArrow(gather(k), "shard int")
            filled.update(f"contexts{k}-{r['shard']}" for r in contexts.collect())
            found.append(discounts(kinds.tolist()))
            rows = merged.where("field = 2").select("shard", "keys", "counts")
    return NgramModel(words, shards, frozenset(filled), tuple(reversed(found)))


def score_texts(texts: DataFrame, model: NgramModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """Each text's ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) beside the columns ``keep``."""
    given = texts.select(F.col(f"`{text}`").cast("string").alias("text"), *[c.alias(k) for k, c in keep.items()])
    fields = "n_tokens long, n_known long, base_score double, score double"
    kept_names, names = list(keep), ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                part = batch.slice(low, 2048)
                found = score(part.column(0))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *[pa.array(found[n], pa.int64() if n[0] == "n" else pa.float64()) for n in names]],
                    names=[*kept_names, *names])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[1:])
    return given.mapInArrow(run, f"{kept}, {fields}" if kept else fields)
