"""Counting the subword pieces of whole texts without writing the pieces out.

The vocabulary merges the adjacent pair with the best score until none is left.  No
piece reaches from a word into the white space behind it, so a text is cut into
pre-tokens, and every distinct pre-token is counted once per process.  New pre-tokens
are merged together, as one ragged array of symbols: in every round each sequence's
best pair, the leftmost on ties, becomes one symbol, all sequences at once.  Sequences
without a pair leave the array, and their remaining symbols are counted.

NULL texts count as empty; an empty text has no piece.  Strings that look like control
pieces are ordinary text.  Repeated rows and NULL keys are kept; extra columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"

# Distinct pre-tokens remembered by one process; the memory is emptied when it is full.
REMEMBERED = 500_000
# In an array a sequence takes one round for each of its merges; longer ones go through a heap.
LONGEST_IN_ARRAY = 256
# Text whose new pre-tokens merge in one array.
GATHERED_CHARS = 2_000_000

_NO_PAIR = np.iinfo(np.int64).max


class PieceCounter:
    """Counts pieces as the merges of a SentencePiece model give them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        # Letters that only occur inside longer pieces; alone they are written as their bytes.
        letters = sorted({c for piece in ids if len(piece) > 1 for c in piece} - ids.keys())
        self.ids = ids | {c: size + k for k, c in enumerate(letters)}
        self.width = size + len(letters)
        self.cost = np.ones(self.width, dtype=np.int64)
        for c in letters:
            self.cost[self.ids[c]] = len(c.encode())
        ranks = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self.pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.width + right] = ranks[model.get_score(i)], i
        self.pair_keys = np.array(sorted(self.pairs), dtype=np.int64)
        found = [self.pairs[k] for k in self.pair_keys.tolist()]
        self.pair_ranks = np.array([r for r, _ in found], dtype=np.int64)
        self.pair_ids = np.array([i for _, i in found], dtype=np.int64)
        joined = {c for piece in ids if len(piece) > 1 for c in piece} - {SPACE}
        inside = "".join(map(re.escape, sorted(joined)))
        self.cut = re.compile(f"{SPACE}*[{inside}]+|{SPACE}+|.", re.DOTALL)
        self.symbol = np.full(0x110000, -1, dtype=np.int64)
        for c, i in self.ids.items():
            if len(c) == 1:
                self.symbol[ord(c)] = i
        self.known: dict[str, int] = {}

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece it makes."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == keys
        return np.where(hit, self.pair_ranks[at], _NO_PAIR), self.pair_ids[at]

    def merge_all(self, words: list[str]) -> np.ndarray:
        """Number of pieces of every word."""
        totals = np.zeros(len(words), dtype=np.int64)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        owner = np.repeat(np.arange(len(words)), lengths)
        last = np.append(owner[1:] != owner[:-1], True)
        ranks, made = self._ranked(symbols, np.append(symbols[1:], 0))
        ranks[last] = _NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(ranks, starts)
            at_best = np.flatnonzero((ranks == np.repeat(best, sizes)) & (ranks != _NO_PAIR))
            merging, first = np.unique(owner[at_best], return_index=True)
            at = at_best[first]
            done = best == _NO_PAIR
            if done.any():
                over = np.repeat(done, sizes)
                np.add.at(totals, owner[over], self.cost[symbols[over]])
            else:
                over = np.zeros(len(symbols), dtype=bool)
            symbols[at] = made[at]
            last[at] = last[at + 1]
            keep = ~over
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            symbols, owner, last, ranks, made = symbols[keep], owner[keep], last[keep], ranks[keep], made[keep]
            if len(at):
                changed = np.concatenate([at, at[at > 0] - 1])
                ranks[changed], made[changed] = self._ranked(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
                ranks[changed[last[changed]]] = _NO_PAIR
        return totals

    def merge_one(self, word: str) -> int:
        """Number of pieces of one long word, its pairs kept in a heap."""
        symbols = self.symbol[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].tolist()
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) >= 0 and (pair := self.pairs.get(symbols[i] * self.width + symbols[j])):
                heapq.heappush(heap, (pair[0], i, symbols[i], symbols[j], pair[1]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return int(sum(self.cost[s] for s in symbols if s >= 0))

    def learn(self, words: set[str]) -> None:
        """Remember the piece counts of new pre-tokens."""
        for w in words:
            if len(w) == 1:
                i = self.ids.get(w)
                self.known[w] = len(w.encode("utf-8", "surrogatepass")) if i is None else int(self.cost[i])
            elif len(w) > LONGEST_IN_ARRAY:
                self.known[w] = self.merge_one(w)
        short = [w for w in words if 1 < len(w) <= LONGEST_IN_ARRAY]
        if short:
            self.known.update(zip(short, self.merge_all(short).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of pieces of every text; pre-tokens are gathered over some texts, so that many merge at once."""
        totals, at = [], 0
        while at < len(texts):
            cut, chars = [], 0
            while at < len(texts) and chars < GATHERED_CHARS:
                text = texts[at] or ""
                cut.append(self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [])
                chars, at = chars + len(text), at + 1
            words = set().union(*cut)
            new = words - self.known.keys()
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = words
            self.learn(new)
            totals += [sum(map(self.known.__getitem__, found)) for found in cut]
        return totals


_COUNTERS: dict[str, PieceCounter] = {}


def counter_for(path: str) -> PieceCounter:
    """This process's counter of a model file; tasks that follow one another share what it remembers."""
    if path not in _COUNTERS:
        _COUNTERS[path] = PieceCounter(path)
    return _COUNTERS[path]


def piece_counts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row: ``key``, the UTF-8 bytes and pieces of ``text``, and whether there are more than ``limit`` pieces."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(path)
        for series in batches:
            yield pd.Series(counter.count(series.tolist()), index=series.index, dtype="int64")

    counted = docs.select(
        F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), count(F.col(text)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_piece_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the pieces of every document and mark those beyond 4,096."""
    return piece_counts(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
