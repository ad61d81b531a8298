"""Mix sources of documents to target weights with integer block quotas.

Each source is dealt into shards by a seeded hash. The words of a shard, its
documents in seeded order, form a ring of equal blocks. Sainte-Laguë
apportionment (each next block goes to the highest quotient votes / (2 * quota + 1))
turns targets into integer quotas, first between sources, then between the
shards of a source. A shard takes whole rounds of its ring and then a run of
neighbouring blocks from a seeded start, so only the run's two ends cut a document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.text import WORD, whole

# Words in a block: small against any source worth a weight.
BLOCK_WORDS = 16
# A source gets one shard for so many words, and all sources together about MAX_SHARDS:
# the quotas are worked out over one row per shard.
SHARD_WORDS = 1 << 20
MAX_SHARDS = 4096


def target_sizes(sizes: Sequence[float], weights: Sequence[float], share: float, cap: float) -> list[float]:
    """Split ``share`` of all sizes by weight; no target exceeds ``cap`` times its size.

    The excess over a cap is shared again by weight among the other sources,
    until none is above its cap.
    """
    left = share * sum(sizes)
    out = [0.0] * len(sizes)
    free = [i for i in range(len(sizes)) if sizes[i] > 0]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit >= cap * sizes[i]]
        if not full:
            for i in free:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = cap * sizes[i]
            left -= out[i]
        free = [i for i in free if i not in set(full)]
    return out


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int]) -> list[int]:
    """Sainte-Laguë quotas: integers that add up to ``seats`` (or to all limits, if those are fewer).

    Ties go to the earlier entry.
    """
    seats = min(seats, sum(m for v, m in zip(votes, limits) if v > 0))
    if seats <= 0:
        return [0] * len(votes)

    def at(divisor: float) -> list[int]:
        return [min(m, math.floor(v / divisor + 0.5)) if v > 0 else 0 for v, m in zip(votes, limits)]

    # A divisor that gives slightly too few seats; the last ones go out one by one.
    low, high = 0.0, 4.0 * sum(votes)
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if sum(at(middle)) > seats:
            low = middle
        else:
            high = middle
    quotas = at(high)
    heap = [(-v / (2 * q + 1), i) for i, (v, q, m) in enumerate(zip(votes, quotas, limits)) if v > 0 and q < m]
    heapq.heapify(heap)
    for _ in range(seats - sum(quotas)):
        _, i = heapq.heappop(heap)
        quotas[i] += 1
        if quotas[i] < limits[i]:
            heapq.heappush(heap, (-votes[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2, seed: int = 17) -> DataFrame:
    """How much of each document a weighted mix of its sources takes.

    Sources in code point order, NULL last, weigh ``weights`` in turn and
    together get ``share`` of all words, none more than ``cap`` times its own.
    Returns ``row`` (the document's columns), ``size``, ``source_size``,
    ``target``, ``rounds`` (whole copies taken), ``spans`` (word ranges taken
    once more, from 0, end exclusive) and ``taken`` (words, repeats counted).
    A document without words takes no part. Repeated rows are separate documents.
    The same rows and seed give the same mix.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]) if docs.columns else F.struct()
    sized = docs.select(row.alias("row"), F.col(f"`{source}`").cast("string").alias("source"),
                        F.xxhash64(F.col(f"`{key}`"), F.lit(seed)).alias("place"),
                        F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    totals = [(r["source"], r["words"]) for r in
              sized.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    sizes = [n for _, n in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, cap)
    per_shard = max(SHARD_WORDS, -(-sum(sizes) // MAX_SHARDS))
    quotas = apportion(targets, round(sum(targets) / BLOCK_WORDS), [cap * -(-n // BLOCK_WORDS) for n in sizes])
    spark = docs.sparkSession
    # One row per source, and below one per shard: both bounded, so both may be broadcast.
    plan = F.broadcast(spark.createDataFrame(
        [(s, n, float(t), max(1, -(-n // per_shard))) for (s, n), t in zip(totals, targets)],
        "source string, source_size long, target double, shards long"))
    dealt = (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
             .drop(plan["source"]).withColumn("shard", F.pmod(F.xxhash64("place"), "shards")))
    shards: dict[str | None, list[tuple[int, int]]] = {}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect():
        shards.setdefault(r["source"], []).append((r["shard"], r["words"]))
    rings = []
    for (name, _), quota in zip(totals, quotas):
        own = sorted(shards.get(name, []))
        blocks = [-(-n // BLOCK_WORDS) for _, n in own]
        for (shard, n), count, q in zip(own, blocks, apportion([n for _, n in own], quota, [cap * b for b in blocks])):
            rings.append((name, shard, n, count, q // count if count else 0, q % count if count else 0))
    ring = F.broadcast(spark.createDataFrame(
        rings, "source string, shard long, ring long, blocks long, rounds long, extra long"))
    order = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (dealt.withColumn("end", F.sum("size").over(order))
              .join(ring, dealt["source"].eqNullSafe(ring["source"]) & (dealt["shard"] == ring["shard"]))
              .drop(ring["source"], ring["shard"]))
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest("blocks", F.lit(1)))
    # The run [a, b) in words; what passes the ring's end goes on from its start.
    a = F.floor(first * F.col("ring") / F.greatest("blocks", F.lit(1)))
    b = F.floor((first + F.col("extra")) * F.col("ring") / F.greatest("blocks", F.lit(1)))
    start = F.col("end") - F.col("size")

    def span(low: Column, high: Column) -> Column:
        return F.struct((F.greatest(low, start) - start).alias("from"), (F.least(high, F.col("end")) - start).alias("to"))

    spans = F.filter(F.array(span(F.lit(0), F.col("b") - F.col("ring")), span(F.col("a"), F.col("b"))),
                     lambda s: s["to"] > s["from"])
    return (placed.withColumns({"a": a, "b": b}).withColumn("spans", spans)
            .withColumn("taken", F.col("size") * F.col("rounds")
                        + F.aggregate("spans", F.lit(0).cast("long"), lambda t, s: t + s["to"] - s["from"]))
            .select("row", "size", "source_size", "target", "rounds", "spans", "taken"))


def mixed_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix: one row per copy taken, cut to the words taken.

    Every row keeps the document's columns; a cut text keeps the white space
    between its words, an uncut one is returned as it was.
    """
    everything = F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    copies = F.concat(F.array_repeat(everything, F.col("rounds").cast("int")), F.col("spans"))
    pieces = F.regexp_extract_all(whole(F.col("row")[text]), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    length = (F.col("copy")["to"] - F.col("copy")["from"]).cast("int")
    cut = F.array_join(F.slice(pieces, (F.col("copy")["from"] + 1).cast("int"), length), "")
    taken = F.when(length == F.col("size"), F.col("row")[text]).otherwise(cut)
    return (mixed.withColumn("copy", F.explode(copies))
            .select(F.col("row").withField(f"`{text}`", taken).alias("row")).select("row.*"))
