"""Near-duplicate groups by SimHash.

A document's fingerprint has 64 bits; each is set if more than half of its word
shingles' hashes set it.  Two fingerprints are linked if few bits differ.

Links are found through an inverted index on byte positions.  With at most d differing
bits, at least 8 - d of the 8 bytes are equal at their position.  The postings are keyed
by three positions and their bytes; the sets of three are chosen so that any four
positions hold one of them.  Joining the postings gives the pairs; the equal bytes of
each pair are counted, pairs below the guaranteed count go, and the bit distance is
verified.  A pair that meets in several postings counts in the first only.  Equal
fingerprints are indexed once, so exact copies never meet each other.

NULL and empty texts have no shingle and fingerprint zero.  Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.components import components
from loomwork.llm.storage import stored
from loomwork.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_WORD = re.compile("[^\x20\x09-\x0d]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Hashes whose bits are counted at once; longer texts are counted in blocks.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the word shingles of ``text``; fewer words than a shingle make one shingle."""
    words = _WORD.findall((text or "").translate(_LOWER))
    n = max(1, len(words) - shingle_words + 1)
    if not words:
        return 0
    counts, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_digest
    for at in range(0, n, _BLOCK):
        hashes = b"".join([digest(" ".join(words[i:i + shingle_words]).encode(), HASH_SEED) for i in range(at, min(n, at + _BLOCK))])
        counts += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            found = np.array([fingerprint(t, shingle_words) for t in series], dtype=np.uint64)
            yield pd.Series(found.view(np.int64), index=series.index)

    return prints(docs[text])


def posting_positions() -> list[tuple[int, ...]]:
    """Sets of three of the 8 byte positions, such that any four positions contain one of them.

    The positions form three classes; a set lies in one class, or has two members in a
    class and one in the next.  Of any four positions, some three lie so."""
    return [s for s in combinations(range(8), 3)
            if len({p % 3 for p in s}) == 1
            or any(sum(p % 3 == c for p in s) == 2 and sum(p % 3 == (c + 1) % 3 for p in s) == 1 for c in range(3))]


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``prints`` (column fp) with at most ``max_bits`` differing bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the posting sets guarantee a meeting for up to 4 differing bits")
    sets = posting_positions()
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.col("fp").bitwiseAND(F.lit(_byte_mask(s))).alias("bytes")) for i, s in enumerate(sets)])
    postings = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.set", "key.bytes")
    a, b = postings.alias("a"), postings.alias("b")
    apart = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first = F.lit(None)
    for i, s in reversed(list(enumerate(sets))):
        first = F.when(apart.bitwiseAND(F.lit(_byte_mask(s))) == 0, i).otherwise(first)
    equal_bytes = sum((F.when(apart.bitwiseAND(F.lit(_byte_mask((p,)))) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    return a.join(
        b,
        (F.col("a.set") == F.col("b.set")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.fp") < F.col("b.fp"))
        & (equal_bytes >= 8 - max_bits) & (F.bit_count(apart) <= max_bits) & (first == F.col("a.set")),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: ``key``, its fingerprint in hexadecimal, and component_id, the smallest key it is linked to, directly or through others."""
    rows = stored(docs.select(F.col(key).alias("_key"), fingerprints(docs, text, shingle_words).alias("fp")))
    classes = rows.groupBy("fp").agg(F.min("_key").alias("first_key"))
    roots = components(links(classes.select("fp"), max_bits))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_key", F.coalesce("root", "fp").alias("root"))
    rooted = stored(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
    )


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key, and of rows that share it that with the
    smallest hash of the text.  NULL keys come last."""
    row = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    named = docs.withColumn("_row", row)
    groups = near_duplicate_groups(named, "_row", text, shingle_words, max_bits)
    gone = groups.where(F.col("_row") != F.col("component_id")).select("_row").distinct()
    # What is left under one name are equal rows of one text.
    return named.join(gone, "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents whose fingerprints of four-word shingles are linked at four or fewer differing bits."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
