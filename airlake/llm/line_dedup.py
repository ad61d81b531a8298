"""Remove lines that repeat an earlier line, exactly or nearly.

A line is the set of its words. An exact set-similarity join finds similar
lines: words are ordered by rarity, and two similar lines share one of their
rarest words (prefix filter) at places (positional filter) and with lengths
(length filter) that allow the similarity. What passes is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.set_join import CELLS, ROUNDS, comparable, in_rounds, overlap_needed, similar
from airlake.llm.storage import stored, stored_alone
from airlake.llm.text import whole, words
from airlake.operators.sizing import BROADCAST_ROWS, small_side

PERCENT = 80
# Lines with fewer distinct words are too few words to be similar: only exact copies of them go, and
# of those only lines of so many characters, as short ones (headings, greetings, brackets) repeat by nature.
LEAST_WORDS, LEAST_CHARACTERS = 5, 20
SPACE = " \t\r\x0b\x0c"
# Words whose cell holds 2 ** FREQUENT occurrences or more are looked up in SPLITS parts.
FREQUENT, SPLITS = 17, 64
# So many of a line's rarest words are looked up first, for the earliest line that has them and so many just before.
LEADING, BEFORE = 3, 6
# A line's mark: bit i tells whether the line has an odd number of words of kind i. Two lines differ in at least
# as many words as in bits. Far fewer bits would say nothing of lines of a hundred words and more.
MARK = ("m0", "m1", "m2", "m3")


def marks(row: np.ndarray, words: np.ndarray, rows: int) -> np.ndarray:
    """The marks of ``rows`` lines, one column per number, from every word's line and hash."""
    kinds = 64 * len(MARK)
    odd = np.bincount(row * kinds + words % kinds, minlength=rows * kinds) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, len(MARK))


def rare_words(sets: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """(id, n, mark, prefix) of the lines in ``sets`` (id, tokens): their number of words, mark and rarest words.

    ``prefix`` holds as many words as two similar lines cannot both lack, the rarest first, each as its
    frequency class (``classes``, by cell) above its hash.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
            words = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64) & 0xFFFFFFFF
            row = np.repeat(np.arange(len(n)), n)
            # Line, class and hash in one number, so that one sort orders every line's words.
            ordered = np.sort(row << 38 | classes[words & (CELLS - 1)] << 32 | words)
            length = n - -(-percent * n // 100) + 1
            first = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) < np.repeat(length, n)
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(ordered[first] & ((1 << 38) - 1)))
            mark = marks(row, words, len(n))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int32()), *[pa.array(np.ascontiguousarray(m)) for m in mark.T], prefix],
                                             names=["id", "n", *MARK, "prefix"])

    key = sets.schema["id"].dataType.simpleString()
    found = sets.select("id", "tokens").mapInArrow(build, f"id {key}, n int, {', '.join(f'{m} long' for m in MARK)}, prefix array<long>")
    return found.select("id", "n", F.struct(*MARK).alias("mark"), "prefix")


def _numbered(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(key, version, text): rows that repeat a key are told apart by their texts; equal rows are one document."""
    value = whole(F.col(f"`{text}`"))
    return docs.select(F.col(f"`{key}`").alias("key"), F.hash(value).alias("version"), value.alias("text"))


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT, least: int = LEAST_WORDS,
                   least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """(id) of every line similar to an earlier one: STRUCT(key, version, line), which is also the order of lines.

    Lines of fewer than ``least`` distinct words count as similar when they are equal but for white
    space around them and have ``least_characters`` or more; text without spaces is such a line.

    Every line is compared with all earlier lines, removed ones included, so the
    result does not depend on the order of work.
    """
    lines = _numbered(docs, text, key).select("key", "version", F.posexplode_outer(F.split("text", "\n")).alias("line", "text"))
    hashed = F.array_distinct(F.transform(words(F.lower("text")), lambda w: F.hash(w)))
    bare = F.btrim("text", F.lit(SPACE))
    copy = F.when(F.length(bare) >= least_characters, F.xxhash64(bare))
    alike = F.when(F.size("tokens") >= least, F.xxhash64(F.sort_array("tokens"))).otherwise(F.col("copy"))
    # Filtered after it is stored: a filter before would hash every line twice.
    every = stored(lines.select(F.struct("key", "version", "line").alias("id"), hashed.alias("tokens"), copy.alias("copy"))
                   .select("id", "tokens", alike.alias("set")), "lines")
    sets = every.where(F.size("tokens") >= least)
    cells = (sets.select(F.explode("tokens").alias("word")).groupBy(F.col("word").bitwiseAND(CELLS - 1).alias("cell"))
             .count().collect())  # CELLS rows at most
    classes = np.zeros(CELLS, np.int64)
    for r in cells:
        classes[r["cell"]] = r["count"].bit_length()

    copies = every.where("set IS NOT NULL").select("id", "set")
    firsts = copies.groupBy("set").agg(F.min("id").alias("first"))
    exact = stored(copies.join(firsts, "set").where(F.col("id") != F.col("first")).select("id"), "copies")

    def possible(x: str, y: str) -> Column:
        """Whether lengths and marks allow the similarity of lines ``x`` and ``y``."""
        n, m = F.col(f"{x}n"), F.col(f"{y}n")
        differ = reduce(Column.__add__, [F.bit_count(F.col(f"{x}mark.{k}").bitwiseXOR(F.col(f"{y}mark.{k}"))) for k in MARK])
        return comparable(n, m, percent) & (differ <= n + m - 2 * overlap_needed(n, m, percent))

    # Most repeats resemble the earliest line that shares one of their rarest words, or one just
    # before them; only the rest needs all partners.
    def sought() -> DataFrame:
        """The rarest words of all lines but exact copies, and whether a line ``repeats`` one of those likely ones."""
        prefixes = stored(rare_words(sets.join(small_side(exact), "id", "left_anti"), classes, percent), "prefixes")
        part = F.when(F.shiftright("token", 32) > FREQUENT, F.pmod(F.xxhash64("id"), F.lit(SPLITS))).otherwise(0)
        same, own = Window.partitionBy("token", "part").orderBy("id"), F.struct("id", "n", "mark")

        def leading(i: int) -> DataFrame:
            """Pairs of a line and such an earlier one that share a word of part ``i`` of all words."""
            words = prefixes.select("id", "n", "mark", F.explode(F.slice("prefix", 1, LEADING)).alias("token"))
            return (words.where(F.pmod("token", F.lit(ROUNDS // 2)) == i).withColumn("part", part)
                    .withColumn("earlier", F.array(F.first(own).over(same), *[F.lag(own, k).over(same) for k in range(1, BEFORE + 1)]))
                    .select("id", "n", "mark", F.explode("earlier").alias("first"))
                    .where((F.col("first.id") < F.col("id")) & possible("", "first."))
                    .select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct())

        likely = in_rounds(leading, "leading", ROUNDS // 2).distinct()
        found = stored_alone(lambda: similar(likely, sets, percent).select(F.col("a").alias("id")).distinct(), "repeats")
        return (prefixes.join(small_side(found.withColumn("repeats", F.lit(True))), "id", "left")
                .select(*prefixes.columns, F.col("repeats").isNotNull().alias("repeats")))

    prefixes = stored_alone(sought, "sought")
    found, seeking = prefixes.where("repeats").select("id"), prefixes.where("NOT repeats")

    def partners(i: int) -> DataFrame:
        """Pairs that share a rare word of part ``i`` of all words."""
        x, y = (lines.select("id", "n", "mark", F.posexplode("prefix").alias("place", "token"))
                .where(F.pmod("token", F.lit(ROUNDS)) == i).alias(name) for lines, name in ((seeking, "x"), (prefixes, "y")))
        needed = overlap_needed(F.col("x.n"), F.col("y.n"), percent)
        pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("y.id") < F.col("x.id")) & possible("x.", "y.")
                       & (F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= needed))
        return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()

    rest = similar(in_rounds(partners, "partners").distinct(), sets, percent).select("a")
    return exact.union(found).union(rest).distinct()


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                           least: int = LEAST_WORDS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; the other columns and all rows stay.

    A document of which nothing is left keeps an empty text; NULL stays NULL.
    """
    gone = stored_alone(lambda: repeated_lines(docs, text, key, percent, least, least_characters).select("id.*").groupBy("key", "version")
                        .agg(F.collect_set("line").alias("gone")), "repeated-lines")
    if (gone.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    value = F.col("row")[text]
    joined = rows.join(gone, F.col("row")[key].eqNullSafe(gone["key"]) & (F.hash(whole(value)) == gone["version"]), "left")
    kept = F.array_join(F.filter(F.split(value, "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    return joined.select(F.col("row").withField(f"`{text}`", F.when(F.col("gone").isNull(), value).otherwise(kept)).alias("row")).select("row.*")
