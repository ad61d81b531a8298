"""Threshold-scaled sketches of texts: every shingle hash below a fixed share of all hashes.

Two sketches agree on which hashes they would keep, so they can be merged, and a
short text can be looked for in a very long one. A text with few shingles keeps
its LEAST smallest hashes; its sketch says up to which bound it is complete, and
two sketches are compared below the smaller of their bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.llm.text import bind, shingle_hashes, word_hashes

WORDS = 5  # in a shingle
SHARE = 1 / 8
LEAST = 64
_ALL = (1 << 63) - 1


def sketch(text: Column | str, words: int = WORDS, share: float = SHARE, least: int = LEAST) -> Column:
    """STRUCT(bound, hashes) of the whole text; NULL, empty and blank texts have no hashes."""
    limit = min(_ALL, int(share * 2**64) - (1 << 63))

    def keep(h: Column) -> Column:
        scaled = F.size(F.filter(h, lambda x: x <= limit))
        kept = F.slice(h, 1, F.greatest(scaled, F.least(F.size(h), F.lit(least)), F.lit(0)))
        return bind(kept, lambda k: F.struct(
            F.when(F.size(k) == F.size(h), F.lit(_ALL)).otherwise(F.greatest(F.lit(limit), F.element_at(k, -1))).alias("bound"),
            k.alias("hashes")))

    return bind(F.sort_array(shingle_hashes(word_hashes(text), words)), keep)


def _below(a: Column, b: Column, use) -> Column:
    """``use`` of both sketches' hashes below the smaller bound."""
    both = F.struct(a.alias("a"), b.alias("b"), F.least(a["bound"], b["bound"]).alias("bound"))
    cut = bind(both, lambda s: F.struct(F.filter(s["a"]["hashes"], lambda x: x <= s["bound"]).alias("a"),
                                        F.filter(s["b"]["hashes"], lambda x: x <= s["bound"]).alias("b")))
    return bind(cut, lambda s: use(F.size(s["a"]), F.size(s["b"]), F.size(F.array_intersect(s["a"], s["b"]))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles (0 to 1); two texts without shingles are alike."""
    return _below(a, b, lambda n, m, both: F.when(n + m == 0, 1.0).otherwise(both / (n + m - both)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; NULL where a's sketch has none to compare."""
    return _below(a, b, lambda n, m, both: F.when(n > 0, both / n))


def merge(a: Column, b: Column) -> Column:
    """The sketch of both texts' shingles together."""
    bound = F.least(a["bound"], b["bound"])
    hashes = F.sort_array(F.array_union(a["hashes"], b["hashes"]))
    return bind(F.struct(bound.alias("bound"), hashes.alias("hashes")), lambda s: F.struct(
        s["bound"].alias("bound"), F.filter(s["hashes"], lambda x: x <= s["bound"]).alias("hashes")))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its bound, then its hashes, in hexadecimal."""
    return F.concat_ws(" ", F.hex(sketch["bound"]), F.array_join(F.transform(sketch["hashes"], F.hex), " "))
