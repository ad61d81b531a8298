"""Approximate nearest neighbours by inner product over a graph that NN-descent builds.

Equal vectors are one node. Nodes are banded by length, so that a few long
vectors do not make all others look alike. Random projections, cut at each
block's own medians, deal a band's nodes into small blocks, several times over;
queries are dealt along into the blocks of every band. Nodes keep their best
partners within their blocks. Then neighbours of neighbours meet, round after
round, until few neighbours change. Queries walk the finished graph greedily,
from the best nodes of their blocks until their best nodes are all visited.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.neighbours import usable
from airlake.llm.storage import stored, stored_alone
from airlake.operators.sizing import small_side

NEIGHBOURS = 24
# Deals into blocks, nodes of a block at most, and medians that cut a block at a time.
TREES, BLOCK, CUTS = 28, 1024, 3
# Share of changed neighbours below which the graph is finished.
SETTLED = 0.02
# A query visits its best so many nodes.
WIDTH = 72
FOUND = "id long, asks boolean, ids array<long>, scores array<double>"


def _vectors(column: pa.Array) -> np.ndarray:
    """Packed 32-bit floats as a matrix."""
    return np.stack([np.frombuffer(v, np.float32) for v in column.to_pylist()]) if len(column) else np.zeros((0, 0), np.float32)


def _found(ids: pa.Array, asks: pa.Array, near: list[np.ndarray], scores: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, asks, pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))],
                                      names=["id", "asks", "ids", "scores"])


def best(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best distinct nodes of all that were found for each node or query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, scores = [], []
            for own, s in zip(batch.column(2), batch.column(3)):
                own, first = np.unique(own.values.to_numpy(zero_copy_only=False), return_index=True)
                s = s.values.to_numpy(zero_copy_only=False)[first]
                order = np.lexsort((own, -s))[:keep]
                near.append(own[order])
                scores.append(s[order])
            yield _found(batch.column(0), batch.column(1), near, scores)

    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("ids", "scores")]
    return found.groupBy("id", "asks").agg(*lists).mapInArrow(run, FOUND)


def _meet(groups: DataFrame, keep: int) -> DataFrame:
    """Within each row's ``members`` (id, asks, vector, scale, floor), each one's best other nodes that beat its floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                members = members.values
                ids, asks = members.field("id").to_numpy(), members.field("asks").to_numpy(zero_copy_only=False)
                v, scale, floor = _vectors(members.field("vector")), members.field("scale").to_numpy(), members.field("floor").to_numpy()
                node = np.flatnonzero(~asks)
                k = min(keep, len(node))
                for low in range(0, len(ids) if k else 0, 1024):
                    part = slice(low, low + 1024)
                    s = (v[part] @ v[node].T) * scale[node]
                    s[(ids[part, None] == ids[node]) & ~asks[part, None]] = -np.inf
                    top = np.argpartition(-s, k - 1, axis=1)[:, :k]
                    score = np.take_along_axis(s, top, axis=1)
                    better = score > floor[part, None]
                    rows = np.flatnonzero(better.any(axis=1))
                    at = np.r_[0, np.cumsum(better.sum(axis=1)[rows])].astype(np.int32)
                    near, scores = (pa.ListArray.from_arrays(at, pa.array(x[better])) for x in (ids[node[top]], score))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][rows]), pa.array(asks[part][rows]), near, scores], names=["id", "asks", "ids", "scores"])

    return groups.mapInArrow(run, FOUND)


def deal(points: DataFrame, dimension: int, seed: int = 7) -> DataFrame:
    """(tree, block, id, asks): the block of every point (id, asks, band, vector) in each tree; blocks hold about BLOCK nodes at most."""
    largest = points.where("NOT asks").groupBy("band").count().agg(F.max("count")).first()[0] or 0
    # Two levels more than even blocks would need, for dense regions.
    levels = int(np.ceil(np.log2(largest / BLOCK) / CUTS)) + 2 if largest > BLOCK else 0
    planes = np.random.default_rng(seed).normal(size=(TREES, dimension, CUTS * levels)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _vectors(batch.column(3))
            for tree in range(TREES if levels else 1):
                p = pa.array(list(v @ planes[tree]), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), tree, np.int32)), *batch.columns[:3], p], names=["tree", "id", "asks", "block", "p"])

    dealt = (points.select("id", "asks", F.col("band").cast("long"), "vector")
             .mapInArrow(project, "tree int, id long, asks boolean, block long, p array<float>"))
    for level in range(levels):
        dealt = stored(dealt, "dealt")
        own = [F.get("p", F.lit(CUTS * level + i)) for i in range(CUTS)]
        cuts = stored(dealt.where("NOT asks").groupBy("tree", "block").agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5, 200).alias(f"c{i}") for i, x in enumerate(own)])
                      .where(F.col("n") > BLOCK), "cuts")
        if cuts.isEmpty():
            break
        side = F.xxhash64("block", *[x > F.col(f"c{i}") for i, x in enumerate(own)])
        dealt = (dealt.join(small_side(cuts), ["tree", "block"], "left")
                 .select("tree", "id", "asks", F.when(F.col("n").isNull(), F.col("block")).otherwise(side).alias("block"), "p"))
    return stored(dealt.select("tree", "block", "id", "asks"), "dealt")


def first_neighbours(points: DataFrame, dimension: int) -> DataFrame:
    """The best nodes that each point (id, asks, band, vector, scale) meets in its blocks; queries are dealt into those of every band."""
    bands = F.array(*[F.lit(r["band"]) for r in points.select("band").distinct().collect()])  # powers of two: 2,200 at most
    dealt = deal(points.withColumn("band", F.explode(F.when(F.col("asks"), bands).otherwise(F.array("band")))), dimension)
    # Nodes that no projection tells apart are dealt on by hash; where very many queries meet a block, they come in parts.
    sizes = dealt.groupBy("tree", "block").agg(F.ceil(F.count_if(~F.col("asks")) / (4 * BLOCK)).alias("cells"), F.ceil(F.count_if("asks") / (4 * BLOCK)).alias("parts"))
    cell = F.pmod(F.xxhash64("id", "tree"), F.greatest("cells", F.lit(1)))
    part = F.when(F.col("asks"), F.array(F.pmod(F.xxhash64("id"), F.greatest("parts", F.lit(1))))).otherwise(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1))
    placed = dealt.join(small_side(sizes), ["tree", "block"]).select("tree", "block", cell.alias("cell"), F.explode(part).alias("part"), "id", "asks")
    member = F.struct("id", "asks", "vector", "scale", F.lit(float("-inf")).alias("floor"))
    groups = placed.join(points.select("id", "asks", "vector", "scale"), ["id", "asks"]).groupBy("tree", "block", "cell", "part").agg(F.collect_list(member).alias("members"))
    return best(_meet(groups.select("members"), NEIGHBOURS), NEIGHBOURS)


def _reverse(graph: DataFrame) -> DataFrame:
    """(id, other): of the nodes that name ``id`` as their neighbour, a seeded choice of as many as it names itself."""
    order = Window.partitionBy("id").orderBy(F.xxhash64("other", "id"))
    named = graph.select(F.explode("ids").alias("id"), F.col("id").alias("other"))
    return named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place")


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: the neighbours of each node meet, and each learns of better ones among the others."""
    floor = F.when(F.size("scores") >= NEIGHBOURS, F.array_min("scores")).otherwise(F.lit(float("-inf")))
    known = nodes.select(F.col("id").alias("other"), "vector", "scale").join(graph.select(F.col("id").alias("other"), floor.alias("floor")), "other", "left")
    member = F.struct(F.col("other").alias("id"), F.lit(False).alias("asks"), "vector", "scale", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    around = graph.select("id", F.explode("ids").alias("other")).union(_reverse(graph)).distinct()
    groups = around.join(known, "other").groupBy("id").agg(F.collect_list(member).alias("members")).select("members")
    return best(_meet(groups, 8).union(graph), NEIGHBOURS)


def settle(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rounds of NN-descent until few neighbours change; scores only rise, so that comes to an end."""
    while True:
        before = graph
        graph = stored_alone(lambda: descend(before, nodes), "graph")
        new = F.size(F.array_except("ids", F.coalesce("old", F.array().cast("array<long>"))))
        changed, links = (graph.join(before.select("id", F.col("ids").alias("old")), "id", "left").agg(F.sum(new), F.sum(F.size("ids"))).first())
        if (changed or 0) <= SETTLED * (links or 0):
            return graph


def walk(asked: DataFrame, starts: DataFrame, graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, ids): the best nodes met by each query (id, vector) on its greedy walk from its ``starts``."""
    around = graph.select("id", F.explode("ids").alias("other")).union(_reverse(graph)).distinct()
    links = stored(around.groupBy("id").agg(F.collect_list("other").alias("near")), "links")
    queries = asked.select(F.col("id").alias("query"), F.col("vector").alias("asked"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, scores = [], []
            for q, members in zip(_vectors(batch.column(1)), batch.column(2)):
                near.append(members.values.field("id").to_numpy())
                scores.append((_vectors(members.values.field("vector")) @ q) * members.values.field("scale").to_numpy())
            yield _found(batch.column(0), pa.array([True] * batch.num_rows), near, scores)

    none = F.array().cast("array<long>")
    seen = starts.select("id", "ids", "scores", none.alias("visited"))
    while True:
        top = F.transform(F.slice(F.sort_array(F.arrays_zip("scores", "ids"), asc=False), 1, WIDTH), lambda x: x["ids"])
        seen = stored(seen.withColumn("next", F.array_except(top, "visited")), "walk")
        if seen.where(F.size("next") > 0).isEmpty():
            return seen.select("id", "ids")
        fresh = (seen.select(F.col("id").alias("query"), "ids", F.explode("next").alias("id")).join(links, "id")
                 .select("query", F.explode(F.array_except("near", "ids")).alias("id")).distinct()
                 .join(nodes.select("id", "vector", "scale"), "id").groupBy("query").agg(F.collect_list(F.struct("id", "vector", "scale")).alias("members"))
                 .join(queries, "query").select("query", "asked", "members").mapInArrow(score, FOUND))
        # The best of all nodes met is enough: what falls behind is never visited.
        met = best(seen.select("id", F.lit(True).alias("asks"), "ids", "scores").union(fresh), 4 * WIDTH)
        seen = (met.join(seen.select("id", F.concat("visited", "next").alias("visited")), "id").select("id", "ids", "scores", "visited"))


def nearest_by_graph(vectors: DataFrame, is_query: Callable[[Column], Column], k: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(query_id, rank, id, score): about the ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Scores are exact, in double precision; a few of the true nearest may be missed,
    which ``neighbours.nearest`` never does. ``k`` is at most NEIGHBOURS - 1. Ties go to the smaller id.
    Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do those of
    another length than most. Of rows that repeat an id one counts.
    """
    if not 0 < k < NEIGHBOURS:
        raise ValueError(f"k must lie between 1 and {NEIGHBOURS - 1}")
    rows = usable(vectors, vector, key)
    dimension = rows.agg(F.mode(F.size("vector"))).first()[0]
    if not dimension:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    return stored_alone(lambda: _nearest(rows.where(F.size("vector") == dimension), dimension, is_query, k), "nearest")


def _nearest(rows: DataFrame, dimension: int, is_query: Callable[[Column], Column], k: int) -> DataFrame:
    largest = F.array_max(F.transform("vector", F.abs))
    length = F.log2(largest) + F.log2(F.aggregate("vector", F.lit(0.0), lambda a, x: a + (x / largest) * (x / largest))) / 2
    rows = stored(rows.groupBy("id").agg(F.max("vector").alias("vector"))
                  .select("id", "vector", F.xxhash64("vector").alias("same"), F.floor(length).cast("int").alias("band")), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    members = stored(rows.withColumn("place", F.row_number().over(Window.partitionBy("same").orderBy("id"))).where(F.col("place") <= k + 1), "members")
    first = members.where("place = 1")
    longest = members.agg(F.max("band")).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            own = batch.column(2).to_numpy()
            v = np.ldexp(v, -(own + 1)[:, None])
            # One more component gives all nodes of a band one length, so that near in angle is large in product; queries have none of it.
            rest = np.where(batch.column(1).to_numpy(zero_copy_only=False), 0, np.sqrt(np.maximum(1 - (v * v).sum(axis=1), 0)))
            full = np.column_stack([v, rest]).astype(np.float32)
            # Products with a node times its scale compare across bands.
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([x.tobytes() for x in full], pa.binary()), pa.array(np.exp2(own - float(longest)))],
                                             names=["id", "asks", "band", "vector", "scale"])

    asked = rows.where(is_query(F.col("id")))
    both = first.select("id", F.lit(False).alias("asks"), "band", "vector").union(
        first.join(asked.select("same").distinct(), "same", "left_semi").select("id", F.lit(True), "band", "vector"))
    points = stored(both.mapInArrow(pack, "id long, asks boolean, band int, vector binary, scale double"), "points")
    nodes, walkers = points.where("NOT asks"), points.where("asks")
    met = stored_alone(lambda: first_neighbours(points, dimension + 1), "met")
    graph = settle(met.where("NOT asks"), nodes)
    return _ranked(walk(walkers, met.where("asks"), graph, nodes), asked, members, k)


def _ranked(found: DataFrame, asked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query among the copies of the nodes found, by exact products."""
    own = members.where("place = 1").select("same", F.col("id").alias("node"))
    near = found.select(F.col("id").alias("node"), F.explode(F.slice("ids", 1, 2 * k)).alias("near")).join(own.select(F.col("node").alias("near"), F.col("same").alias("near_same")), "near")
    pairs = (asked.join(own, "same").select(F.col("id").alias("query_id"), F.col("vector").alias("asked"), "node").join(near, "node")
             .join(members.select(F.col("same").alias("near_same"), "id", "vector"), "near_same").where("id <> query_id"))
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.select("query_id", "id", product.alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
