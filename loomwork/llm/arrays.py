"""Column helpers for work on the words of one text, all built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run without the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often ``body`` uses it, lambdas included."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers; 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def position_bits(items: Column) -> Column:
    """Bits that the positions of an array need."""
    return F.length(F.bin(F.size(items).cast("long")))


def window_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, in order; an array with fewer words has none."""
    def hashes(h: Column) -> Column:
        first = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def sorted_with_positions(hashes: Column, bits: Column) -> Column:
    """The hashes in ascending order, each with its position in its lowest ``bits``: equal hashes stand together, in text order."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
