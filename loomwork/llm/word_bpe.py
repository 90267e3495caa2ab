"""Byte-pair encoding of whole texts with a word-level vocabulary file, and back to text.

White space never lies inside a token of such a vocabulary, so a text is cut at
white space and every distinct chunk is encoded once per task.  Inside a word the
merge loop keeps two short contiguous arrays: the start of every part and the rank of
every adjacent pair of parts.  It scans the ranks for the minimum, deletes the
boundary between the two parts, and refreshes the ranks beside it.  Words of over
``LONGEST_IN_ARRAY`` letters, where such scans would take too long, use a heap of pairs.

NULL texts count as empty; an empty text has no ids and decodes to an empty text.
Repeated rows and clashing extra columns are kept as they are.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import repeat
from operator import add

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

# Unicode white space; unlike str.split() it leaves the ASCII information separators alone.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"

# Distinct chunks and words remembered by one task; a memory is emptied when it is full.
REMEMBERED_CHUNKS = 600_000
REMEMBERED_WORDS = 400_000

# Longer words are merged by a heap instead of an array.
LONGEST_IN_ARRAY = 256
# Longer chunks and words aren't remembered.
LONGEST_REMEMBERED = 64

_NO_PAIR = 1 << 60


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """This process's encoder of a vocabulary file; tasks that follow one another share what it remembers."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class WordEncoder:
    """Encodes white-space-free chunks with the merges of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids = dict(spec["model"]["vocab"])
        # A merge is known by its result; beside its rank stands where its two parts meet.
        self.merges = {left + right: (rank, len(left)) for rank, (left, right) in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE).replace(f"[{WHITE_SPACE}]", WHITE_SPACE))
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.letter_pairs = {text: rank for text, (rank, _) in self.merges.items() if len(text) == 2}
        ends = 2 + len(self.word_end)
        self.last_pairs = {text[:2]: rank for text, (rank, at) in self.merges.items() if len(text) == ends and at == 1 and text.endswith(self.word_end)}
        self.symbols = byte_symbols()
        self.known: dict[str, list[int]] = {}
        self.digested: dict[str, tuple[int, str, str]] = {}

    def merge(self, text: str) -> list[str]:
        """Parts of ``text``, a word with its end mark: the adjacent pair of lowest rank is merged,
        the leftmost first, until no pair has a rank."""
        size = len(text) - len(self.word_end)
        if size > LONGEST_IN_ARRAY:
            return self.merge_long(text)
        starts = [*range(size), len(text)]
        ranks = list(map(self.letter_pairs.get, map(add, text, text[1:size]), repeat(_NO_PAIR)))
        if ranks:
            ranks[-1] = self.last_pairs.get(text[size - 2:size], _NO_PAIR)
        merges = self.merges.get
        while ranks and (lowest := min(ranks)) != _NO_PAIR:
            i = ranks.index(lowest)
            del starts[i + 1], ranks[i]
            b = starts[i + 1]
            if i:
                known = merges(text[starts[i - 1]:b])
                ranks[i - 1] = known[0] if known and known[1] == starts[i] - starts[i - 1] else _NO_PAIR
            if i < len(ranks):
                known = merges(text[starts[i]:starts[i + 2]])
                ranks[i] = known[0] if known and known[1] == b - starts[i] else _NO_PAIR
        return [text[a:b] for a, b in zip(starts, starts[1:])]

    def merge_long(self, text: str) -> list[str]:
        """The same parts by a heap of pairs, whose time hardly grows faster than the word."""
        size = len(text) - len(self.word_end)
        after, before, heap = [*range(1, size), len(text)], [*range(-1, size - 1)], []

        def offer(a: int) -> None:
            """The pair of the part at ``a`` and the next one, if it has a rank."""
            b = after[a]
            if b < size and (known := self.merges.get(text[a:after[b]])) and known[1] == b - a:
                heappush(heap, (known[0], a, b, after[b]))

        for a in range(size):
            offer(a)
        while heap:
            _, a, b, end = heappop(heap)
            # A part that was merged away has no next one.
            if after[a] == b and after[b] == end:
                after[a], after[b] = end, 0
                if end < size:
                    before[end] = a
                offer(a)
                if before[a] >= 0:
                    offer(before[a])
        parts, a = [], 0
        while a < size:
            parts.append(text[a:after[a]])
            a = after[a]
        return parts

    def word(self, word: str) -> list[int]:
        """Ids of one word in lower case."""
        if (ids := self.known.get(word)) is None:
            plain = word.isascii() and word.isprintable()
            text = word if plain else "".join([self.symbols[b] for b in word.encode("utf-8", "surrogatepass")])
            ids = [self.ids[part] for part in self.merge(text + self.word_end) if part in self.ids]
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            if len(word) <= LONGEST_REMEMBERED:
                self.known[word] = ids
        return ids

    def chunk(self, chunk: str) -> list[int]:
        """Ids of one white-space-free chunk."""
        out: list[int] = []
        for part in self.cut_special.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # Lower case goes letter by letter: a capital sigma has one form wherever it stands.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if plain.isalpha() and plain.isascii():
                    out.extend(self.word(plain))
                    continue
                for word in self.words.findall(plain):
                    out.extend(self.word(word))
        return out

    def encode(self, text: str) -> list[int]:
        return [i for chunk in re.findall(f"[^{WHITE_SPACE}]+", text) for i in self.chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.tokens[i] for i in ids)


def _encoded(batches: Iterator[pd.DataFrame], path: str, text: str) -> Iterator[pd.DataFrame]:
    """Per text: token count, the ids in decimal and the decoded text, as digests."""
    encoder, chunks = encoder_for(path), re.compile(f"[^{WHITE_SPACE}]+")
    known = encoder.digested
    for batch in batches:
        counts, ids_digests, text_digests = [], [], []
        for value in batch[text]:
            found = chunks.findall(value or "")
            new = set(found).difference(known)
            if len(known) + len(new) > REMEMBERED_CHUNKS:
                known.clear()
                new = set(found)
            for c in new:
                ids = encoder.chunk(c)
                known[c] = (len(ids), " ".join(map(str, ids)), encoder.decode(ids))
            parts = [p for c in found if (p := known[c])[0]]
            counts.append(sum(p[0] for p in parts))
            ids_digests.append(hashlib.sha256(" ".join([p[1] for p in parts]).encode()).hexdigest())
            text_digests.append(hashlib.sha256(" ".join([p[2] for p in parts]).encode()).hexdigest())
            for c in new:
                if len(c) > LONGEST_REMEMBERED:
                    del known[c]
        yield pd.DataFrame({"_row": batch["_row"], "n_tokens": counts, "ids_sha256": ids_digests, "decoded_sha256": text_digests})


def encode_ids(docs: DataFrame, path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with an array column of the token ids of ``text``; an existing column ``output`` is replaced."""

    @F.pandas_udf("array<int>")
    def ids(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(path)
        for series in values:
            yield pd.Series([encoder.encode(v or "") for v in series], index=series.index, dtype=object)

    return docs.withColumn(output, ids(F.col(text)))


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that the array column ``ids`` decodes to; a NULL array gives an empty text."""

    @F.pandas_udf("string")
    def text(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(path)
        for series in values:
            yield pd.Series(["" if v is None else encoder.decode(v) for v in series], index=series.index, dtype=object)

    return docs.withColumn(output, text(F.col(ids)))


def token_digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, the number of tokens, and SHA-256 digests of the decimal ids joined by spaces and of the decoded text."""
    rows = docs.select(F.col(key).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInPandas(
        lambda batches: _encoded(batches, path, "_text"),
        f"_row {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    ).withColumnRenamed("_row", key)


def run_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document; digests let two runs be compared without storing the ids."""
    return token_digests(read_table(spark, base, "documents"), vocabulary_path())
