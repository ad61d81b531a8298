"""Words and shingles of a text column as built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space separates words; every other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
BREAK = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, or the empty text for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it.

    The optimizer copies an aliased expression into every filter it pushes down;
    a lambda variable is never copied, so work per element stays constant.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column | str) -> Column:
    """Number of words in the whole text."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def words(text: Column | str) -> Column:
    """Words of the whole text in order."""
    return F.array_remove(F.split(whole(text), BREAK), "")


def word_hashes(text: Column | str) -> Column:
    """A 64-bit hash of every word in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def shingle_hashes(hashes: Column, width: int) -> Column:
    """Distinct hashes of ``width`` consecutive words; a shorter text is one shingle, an empty one has none."""

    def windows(h: Column) -> Column:
        every = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
        return F.array_distinct(F.slice(every, 1, F.greatest(F.size(h) - (width - 1), F.lit(1))))

    return bind(hashes, windows)
