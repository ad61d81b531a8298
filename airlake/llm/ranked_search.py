"""Ranked lexical search: the documents that score highest for each query text, found by dense matrix products.

One pass over the documents keeps only how often they hold terms of the queries.
A second one turns these counts into impacts and multiplies tiles of them (terms
times documents) by tiles of the queries' term weights (queries times terms).
All weights and impacts are whole numbers, and a tile's terms are split until no
sum can reach 2^53, so sums in double precision are exact and ties are true ties.

Queries are worked on in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.llm.terms import pieces, split_terms

# Different terms of all queries of a block, added up; queries, terms and documents of a tile.
BLOCK, QUERIES, TERMS, DOCUMENTS = 1 << 17, 256, 2048, 512
# Every impact lies below this.
IMPACT = 1_000_000
EXACT = 1 << 53
FOUND = "query long, doc_id long, score long"


def query_terms(items: DataFrame, text: str, key: str) -> DataFrame:
    """(item_id, term, n): how often each query holds each of its terms; rows that share an id are one query."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            terms = split_terms(piece.column(1))
            owner = np.repeat(np.arange(len(piece)), np.diff(terms.texts))
            term = terms.encoded().dictionary_decode().cast(pa.large_string())
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(owner)), term.cast(pa.string())], names=["item_id", "term"])

    rows = items.select(F.col(f"`{key}`").cast("long").alias("item_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(count, "item_id long, term string").groupBy("item_id", "term").agg(F.count("*").alias("n"))


def postings(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, length, terms, counts) of every document with a term: its length in terms, and its terms of ``vocabulary``."""
    known = pa.array([v.encode() for v in vocabulary], pa.large_binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            terms = split_terms(piece.column(1))
            coded = terms.encoded()
            number = pc.index_in(coded.dictionary, value_set=known).fill_null(-1).to_numpy()
            number = number[coded.indices.to_numpy()] if len(number) else np.zeros(0, np.int64)
            owner = np.repeat(np.arange(len(piece)), np.diff(terms.texts))[number >= 0]
            pair, n = np.unique(owner * max(len(known), 1) + number[number >= 0], return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(piece) + 1) * max(len(known), 1))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in ((pair % max(len(known), 1)).astype(np.int32), n)]
            table = pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(terms.texts)), *lists], names=["doc_id", "length", "terms", "counts"])
            yield table.filter(pa.array(np.diff(terms.texts) > 0))

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def document_counts(found: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of ``terms`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    out = np.zeros(terms, np.int64)
    for row in found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def exact_tiles(weights: np.ndarray, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(weights, terms) in parts whose products with impacts add up to less than 2^53 for every query."""
    if not len(terms):
        return
    if int(weights.sum(axis=1).max()) * IMPACT < EXACT:
        yield weights.astype(np.float64), terms
    elif len(terms) > 1:
        half = len(terms) // 2
        yield from exact_tiles(weights[:, :half], terms[:half])
        yield from exact_tiles(weights[:, half:], terms[half:])
    else:
        yield from exact_tiles(weights // 2, terms)
        yield from exact_tiles(weights - weights // 2, terms)


def query_tiles(query: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """(queries, their tiles) of a sparse table of weights sorted by query."""
    for low in range(0, int(query[-1]) + 1 if len(query) else 0, QUERIES):
        own = slice(*np.searchsorted(query, [low, low + QUERIES]))
        used, column = np.unique(term[own], return_inverse=True)
        tiles = []
        for first in range(0, len(used), TERMS):
            inside = (column >= first) & (column < first + TERMS)
            dense = np.zeros((int(query[own][-1]) - low + 1, min(TERMS, len(used) - first)), np.int64)
            dense[query[own][inside] - low, column[inside] - first] = weight[own][inside]
            tiles += exact_tiles(dense, used[first:first + TERMS])
        if tiles:
            yield low + np.arange(len(tiles[0][0])), tiles


class Best:
    """The ``k`` best documents of every query among those seen so far; equal scores go to the smaller number."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)  # a lower score cannot enter
        self.rows = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        a, b = np.nonzero(scores >= self.least[queries][:, None])
        if not len(a):
            return
        new = (queries[a], scores[a, b], missing[b], ids[b])
        touched = np.isin(self.rows[0], queries)
        query, score, none, doc = (np.concatenate([x[touched], y]) for x, y in zip(self.rows, new))
        order = np.lexsort((doc, none, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = score[order][last]
        keep = order[place < self.k]
        merged = (query[place < self.k], score[keep], none[keep], doc[keep])
        self.rows = [np.concatenate([x[~touched], y]) for x, y in zip(self.rows, merged)]


def _search_block(docs: DataFrame, terms: list[tuple[int, str, int]], k: int) -> DataFrame:
    """The best documents for the queries of one block, given as (query number, term, count) sorted by number."""
    vocabulary = sorted({t for _, t, _ in terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    found = stored(postings(docs, vocabulary), "postings")
    n, total = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in document_counts(found, len(vocabulary)).tolist()], np.int64)
    query = np.array([q for q, _, _ in terms], np.int64)
    term = np.array([place[t] for _, t, _ in terms], np.int64)
    value = weight[term] * np.array([c for _, _, c in terms], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(query_tiles(query, term, value))
        best = Best(int(query[-1]) + 1, k)
        column = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for low in range(0, len(batch), DOCUMENTS):
                part = batch.slice(low, DOCUMENTS)
                length = part.column(1).to_numpy()
                own = np.repeat(np.arange(len(part)), pc.list_value_length(part.column(2)).to_numpy())
                ids, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                impact = 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * length * n // total)[own])
                for queries, parts in tiles:
                    scores = np.zeros((len(queries), len(part)), np.int64)
                    for weights, used in parts:
                        column[:] = -1
                        column[used] = np.arange(len(used))
                        at = column[ids]
                        dense = np.zeros((len(used), len(part)))
                        dense[at[at >= 0], own[at >= 0]] = impact[at >= 0]
                        scores += (weights @ dense).astype(np.int64)
                    best.add(queries, scores, part.column(0).fill_null(0).to_numpy(), part.column(0).is_null().to_numpy(zero_copy_only=False))
        q, s, none, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(doc, mask=none), pa.array(s)], names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.mapInArrow(score, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id",
           item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item, none with a score of 0.

    A document scores, for each of an item's terms (repeats included), the term's weight, which falls with
    the documents holding it, times an impact that grows with the term's count and falls with the document's length.
    Equal scores go to the smaller ``doc_id``, NULL last; repeated rows are separate documents. NULL texts
    have no terms. Items that share an id, or have none, are one item.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    asked = stored(query_terms(items, item_text, item_key), "query-terms")
    blocks = -(-asked.count() // BLOCK)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").collect()
        if not own:
            continue
        names = list(dict.fromkeys(r["item_id"] for r in own))
        number = {name: i for i, name in enumerate(names)}
        found = _search_block(rows, [(number[r["item_id"]], r["term"], r["n"]) for r in own], k)
        ids = spark.createDataFrame(list(enumerate(names)), "query long, item_id long")
        out = out.unionByName(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return out
