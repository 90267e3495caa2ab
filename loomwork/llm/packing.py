"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and one closing id.  Documents longer than a
sequence are cut into full sequences and a rest.  The pieces are dealt at random into
groups of bounded size, and each group is packed on its own, first-fit decreasing: a
tournament tree over the bins' free room finds the first bin that a piece fits.

NULL texts count as empty, so such a document is its closing id alone.  Repeated rows
are packed as often as they occur; other columns are ignored.  An empty table gives an
empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.storage import stored
from loomwork.llm.word_bpe import WHITE_SPACE, vocabulary_path
from loomwork.sources.tables import read_table

SEQUENCE_TOKENS = 4096
CLOSING_ID = 2
# Pieces packed together; large enough that the few half-empty bins of a group don't matter.
GROUP_PIECES = 8192

# Distinct chunks whose ids one process remembers; the memory is emptied when it is full.
REMEMBERED_CHUNKS = 1_500_000
# Marks that often follow a word.
MARKS = ".,;:!?*$%&#"

_TOKENIZERS: dict[str, tuple[object, dict[str, bytes], dict[str, bytes]]] = {}


def _tokenizer(path: str) -> tuple[object, dict[str, bytes], dict[str, bytes]]:
    """This process's tokenizer of a file, and the ids of the chunks and of the parts of chunks it has met, as little-endian bytes."""
    if path not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _TOKENIZERS[path] = tokenizer, {}, {}
    return _TOKENIZERS[path]


def _parts(chunk: str) -> tuple[str, ...]:
    """A word in lower case and the marks behind it, if that is all; they have their tokens apart from each other."""
    word = chunk.rstrip(MARKS)
    if word.isalpha() and "Σ" not in word:
        return (word.lower(), chunk[len(word):]) if len(word) < len(chunk) else (word.lower(),)
    return (chunk,)


def _learn(tokenizer: object, known: dict[str, bytes], parts: dict[str, bytes], chunks: list[str]) -> None:
    """Remember the ids of new chunks; the tokenizer only sees parts that no earlier chunk had."""
    cut = [_parts(c) for c in chunks]
    new = list({p for c in cut for p in c if p not in parts})
    if len(parts) + len(new) > REMEMBERED_CHUNKS:
        parts.clear()
        new = list({p for c in cut for p in c})
    for p, encoded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        parts[p] = array("I", encoded.ids).tobytes()
    for c, ps in zip(chunks, cut):
        known[c] = b"".join([parts[p] for p in ps])


def _pieces(batches: Iterator[pd.DataFrame], path: str, size: int, closing: int) -> Iterator[pd.DataFrame]:
    """Cut each document's ids into pieces of at most ``size``; no token spans white space, so ids are looked up chunk by chunk."""
    tokenizer, known, parts = _tokenizer(path)
    chunks = re.compile(f"[^{WHITE_SPACE}]+")
    end, part, row = closing.to_bytes(4, "little"), TaskContext.get().partitionId() if TaskContext.get() else 0, 0
    for batch in batches:
        out = []
        for key, text in zip(batch["_key"], batch["_text"]):
            found = chunks.findall(text or "")
            new = list(set(found).difference(known))
            if len(known) + len(new) > REMEMBERED_CHUNKS:
                known.clear()
                new = list(set(found))
            _learn(tokenizer, known, parts, new)
            ids = b"".join(map(known.__getitem__, found)) + end
            total = len(ids) // 4
            for start in range(0, total, size):
                piece = ids[4 * start:4 * (start + size)]
                out.append((key, start, len(piece) // 4, zlib.crc32(piece), total, part, row))
                row += 1
        yield pd.DataFrame(out, columns=["_key", "start", "length", "ids_crc32", "doc_tokens", "_part", "_row"])


def first_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(bin, offset) of every piece.  The longest go first, each into the first bin with room for it.

    The tree's leaves are the bins' free room and every inner node holds the larger of its
    two children, so the first bin with enough room is found from the root in one descent."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        placed[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def pack(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS,
         closing: int = CLOSING_ID, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece: its document, the ids before it there, its length and CRC-32, and its sequence and offset in it."""
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    columns = f"_key {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = stored(rows.mapInPandas(
        lambda batches: _pieces(batches, path, size, closing), f"{columns}, _part long, _row long",
    ))
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_part", "_row"], ignore_index=True)
        placed = first_fit_decreasing(frame["length"].tolist(), size)
        frame["sequence_id"] = [(int(group[0]) << 32) + b for b, _ in placed]
        frame["offset"] = [o for _, o in placed]
        return frame.drop(columns=["_part", "_row", "_group"])

    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64("_part", "_row"), F.lit(groups)))
        .groupBy("_group").applyInPandas(packed, f"{columns}, sequence_id long, offset long")
        .withColumnRenamed("_key", key)
    )


def run_pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens."""
    return pack(read_table(spark, base, "documents"), vocabulary_path())
