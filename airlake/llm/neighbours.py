"""Exact nearest neighbours by inner product.

Rows are dealt into parts and queries into groups, and every part meets every
group in one matrix product. Each meeting hands on only a query's best rows, so
what is shuffled stays small beside the products. No index decides what is
compared: the result holds for any lengths, clusters and repeats of vectors. The
products grow with queries times rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Components held by one part of the rows and one group of queries, and the fewest parts.
PART, GROUP, PARTS = 1 << 21, 1 << 22, 32
# Products held at a time.
PRODUCTS = 1 << 22
FOUND = "query_id long, id long, score double"


def usable(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """(id, vector) of the rows that take part: no NULL, non-finite or missing component, not all zero."""
    v = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), v.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table (id, vector)."""
    column = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)


def _few_copies(ids: np.ndarray, v: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` smallest ids of every distinct vector: no other copy can be among the best."""
    _, same = np.unique(np.ascontiguousarray(v).view(f"V{v.shape[1] * v.itemsize}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.flatnonzero(np.r_[True, np.diff(same[order]) != 0])
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
    return order[place < keep]


def best_of(asked: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best rows but itself; ties go to the smaller id."""
    few = _few_copies(*rows, k + 1)
    ids, v = rows[0][few], rows[1][few]
    longest = np.sqrt((v * v).sum(axis=1).max())
    out = []
    step = max(1, PRODUCTS // len(ids))
    for low in range(0, len(asked[0]), step):
        own, q = asked[0][low:low + step], asked[1][low:low + step]
        s = q @ v.T
        # The matrix product rounds equal vectors differently by their place, so all within its error are scored again.
        error = 4 * v.shape[1] * np.finfo(float).eps * longest * np.sqrt((q * q).sum(axis=1))
        least = np.partition(s, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1] - error if len(ids) > k + 1 else np.full(len(q), -np.inf)
        a, b = np.nonzero(s >= least[:, None])
        other = own[a] != ids[b]
        a, b = a[other], b[other]
        score = np.zeros(len(a))
        for i in range(v.shape[1]):
            score += q[a, i] * v[b, i]
        order = np.lexsort((ids[b], -score, a))
        a, b, score = a[order], b[order], score[order]
        top = np.arange(len(a)) - np.searchsorted(a, a) < k
        out.append((own[a[top]], ids[b[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, is_query, k: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Rows are compared with all others but themselves; ties go to the smaller id.
    Vectors that are NULL, zero, or hold NULL or non-finite components take no
    part, nor do those of another length than most. Of rows that repeat an id one counts.
    """
    rows = usable(vectors, vector, key)
    dimension, n = rows.agg(F.mode(F.size("vector")), F.count("*")).first()
    if not dimension:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == dimension).groupBy("id").agg(F.max("vector").alias("vector"))
    asked = rows.where(is_query(F.col("id")))
    parts = max(PARTS, -(-n * dimension // PART))
    groups = max(1, -(-asked.count() * dimension // GROUP))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    left = asked.select("id", "vector", dealt(groups).alias("group"), every(parts).alias("part"))
    right = rows.select("id", "vector", dealt(parts).alias("part"), every(groups).alias("group"))

    def meet(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = best_of(_matrix(queries), _matrix(others), k) if len(queries) and len(others) else ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    found = left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
