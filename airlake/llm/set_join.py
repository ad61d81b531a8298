"""Parts of exact set-similarity joins: token rarity, verification, connected components.

A set is an array of token hashes in one global order, rare tokens first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.operators.sizing import small_side

# Tokens are counted in so many cells by hash: one fixed-size table tells frequent tokens at any scale.
CELLS = 1 << 16
# Large joins run in so many parts, one after another: the disk holds one part's shuffle files at a time.
ROUNDS = 8
# So many pairs are verified at once in any case.
FEW_PAIRS = 100_000


def in_rounds(build: Callable[[int], DataFrame], name: str, rounds: int = ROUNDS) -> DataFrame:
    """All rows of ``build(0)`` to ``build(rounds - 1)``, each stored before the next begins."""
    return reduce(DataFrame.union, [stored(build(i), name) for i in range(rounds)])


def overlap_needed(n: Column, m: Column, percent: int) -> Column:
    """Tokens that sets of n and m tokens must share for a Jaccard similarity of ``percent``."""
    return F.ceil(F.lit(percent) * (n + m) / (100 + percent))


def comparable(n: Column, m: Column, percent: int) -> Column:
    """Whether sizes alone allow the similarity."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose sets, found in ``sets`` (id, tokens), reach the similarity.

    Only sets that occur in a pair leave the scan when their ids fit a broadcast.
    """
    pairs = stored(pairs, "pairs")
    rounds = ROUNDS // 2 if pairs.count() > FEW_PAIRS else 1

    def verified(i: int) -> DataFrame:
        part = pairs.where(F.pmod(F.xxhash64("a"), F.lit(rounds)) == i)
        needed = small_side(part.select(F.col("a").alias("id")).union(part.select("b")).distinct())
        own = sets.select("id", "tokens").join(needed, "id", "left_semi")
        left, right = (own.select(F.col("id").alias(k), F.col("tokens").alias(f"tokens_{k}")) for k in "ab")
        both = F.size(F.array_intersect("tokens_a", "tokens_b"))
        return (part.join(left, "a").join(right, "b")
                .where(100 * both >= percent * (F.size("tokens_a") + F.size("tokens_b") - both)).select("a", "b"))

    return in_rounds(verified, "similar", rounds)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that links reach.

    Turns large and small stars in alternation: each round links every id to the
    smallest neighbour, so the rounds grow with the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(least.select("a", "m")).distinct(), "links")
