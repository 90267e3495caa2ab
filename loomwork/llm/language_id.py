"""Language identification with unigrams over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways.  Each language has
a probability for every piece; the probability of a word in a language is the sum over all
its segmentations, which a forward pass over the word adds up.  A text's score is the product
over its words, times the language's share of the labelled texts.

The piece probabilities are learned by expectation maximisation: a backward pass gives the
expected use of every piece over all segmentations of the words seen in a language.  Learning
uses about ``MAX_TEXTS`` labelled texts per language, drawn by a hash; counting words, both
passes and scoring run on the executors, and what reaches the driver is one number per
language and piece.

Words are runs of letters in lower case, scored in stretches of ``STRETCH`` letters, so a run
of any length costs time in proportion.  A letter without a piece of its own counts as the
unknown piece.  NULL texts and texts without a letter get the language ``und`` and score 0, as
do all texts if nothing is labelled.  Equal texts get equal results, repeated rows stay, an
empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.storage import stored
from loomwork.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
# Labelled texts per language that learning uses, about.
MAX_TEXTS = 2_000
EM_STEPS = 3
STRETCH = 32
# No piece is less likely than this, so the probability of a stretch stays above the smallest double.
RAREST = 1e-8
# Numbers in the table of a forward pass, and those kept for words that were met before.
TABLE_NUMBERS = 3_000_000
KEPT_NUMBERS = 4_000_000
# Words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]{1,%d}" % STRETCH)
_PIECE = re.compile(r"▁?[^\W\d_]+|▁")
_LETTER = regex.compile(r"\p{L}")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@lru_cache(maxsize=2)
def pieces_of(path: str) -> tuple[str, ...]:
    """Pieces made of letters in lower case, with or without the mark of a word's beginning; the first stands for unknown letters."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return ("", *(p for p in found if _PIECE.fullmatch(p) and p == p.lower()))


@lru_cache(maxsize=2)
def _finder(path: str) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for i, piece in enumerate(pieces_of(path)):
        if piece:
            finder.add_word(piece, (len(piece), i))
    finder.make_automaton()
    return finder


class Lattice:
    """All places where pieces fit into some words, each word led by the mark of its beginning."""

    def __init__(self, words: list[str], path: str):
        joined = "▁" + "▁".join(words)
        # A piece holds the mark at its beginning only, so none reaches from one word into the next.
        found = np.array([(end, length, piece) for end, (length, piece) in _finder(path).iter(joined)], dtype=np.int64).reshape(-1, 3)
        alone = np.ones(len(joined), dtype=bool)
        alone[found[found[:, 1] == 1, 0]] = False
        unknown = np.flatnonzero(alone)
        found = np.vstack([found, np.stack([unknown, np.ones_like(unknown), np.zeros_like(unknown)], axis=1)])
        self.sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), self.sizes)[found[:, 0]]
        self.word, self.piece = word, found[:, 2]
        self.end = found[:, 0] + 1 - (np.cumsum(self.sizes) - self.sizes)[word]
        self.start = self.end - found[:, 1]

    def _pass(self, chances: np.ndarray, here: np.ndarray, before: np.ndarray, table: np.ndarray, order: range) -> np.ndarray:
        """Fills ``table`` (place, word, language): at each place, the sum over the pieces ending ``here`` of what lies ``before`` them."""
        rows = np.lexsort((self.word, here))
        cuts = np.searchsorted(here[rows], np.arange(table.shape[0] + 1))
        for place in order:
            mine = rows[cuts[place]:cuts[place + 1]]
            if len(mine):
                word = self.word[mine]
                first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                table[place, word[first]] = np.add.reduceat(table[before[mine], word] * chances[self.piece[mine]], first, axis=0)
        return table

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of every beginning of every word, summed over all its segmentations; ``chances`` is (piece, language)."""
        table = np.zeros((self.sizes.max() + 1, len(self.sizes), chances.shape[1]))
        table[0] = 1
        return self._pass(chances, self.end, self.start, table, range(1, len(table)))

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """The same for what follows each place."""
        table = np.zeros((self.sizes.max() + 1, len(self.sizes), chances.shape[1]))
        table[self.sizes, np.arange(len(self.sizes))] = 1
        return self._pass(chances, self.start, self.end, table, range(len(table) - 2, -1, -1))

    def word_chances(self, chances: np.ndarray) -> np.ndarray:
        """Probability of every word in every language."""
        return self.forward(chances)[self.sizes, np.arange(len(self.sizes))]

    def expected_use(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected use of every piece in one language whose words occur ``times``."""
        ahead, behind = self.forward(chances), self.backward(chances)
        share = ahead[self.start, self.word, 0] * chances[self.piece, 0] * behind[self.end, self.word, 0] / behind[0, self.word, 0]
        return np.bincount(self.piece, share * times[self.word], minlength=len(chances))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of each language, summed in parts of bounded size."""
    def drain(counts: Counter) -> Iterator[pd.DataFrame]:
        while counts:
            part = [counts.popitem() for _ in range(min(len(counts), 20_000))]
            yield pd.DataFrame([(lang, word, n) for (lang, word), n in part], columns=["lang", "word", "times"])

    counts: Counter = Counter()
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts.update((lang, w) for w in words_of(text))
            if len(counts) > COUNTED_WORDS:
                yield from drain(counts)
    yield from drain(counts)


class Model:
    """Languages, their shares, and the piece probabilities of each as (piece, language)."""

    def __init__(self, languages: list[str], shares: list[float], chances: np.ndarray):
        self.languages, self.shares, self.chances = languages, shares, chances


def _step(words: DataFrame, languages: list[str], chances: np.ndarray, path: str) -> np.ndarray:
    """Piece probabilities after one step of expectation maximisation."""
    known = words.sparkSession.sparkContext.broadcast(chances)  # one number per piece and language

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use = np.zeros(known.value.shape)
        for batch in batches:
            for lang, mine in batch.groupby("lang"):
                at = languages.index(lang)
                lattice = Lattice(mine["word"].tolist(), path)
                use[:, at] += lattice.expected_use(known.value[:, [at]], mine["times"].to_numpy(dtype=float))
        piece, at = np.nonzero(use)
        yield pd.DataFrame({"piece": piece, "language": at, "times": use[piece, at]})

    found = words.mapInPandas(expect, "piece int, language int, times double").groupBy("piece", "language").agg(F.sum("times").alias("times")).toPandas()
    use = np.full(chances.shape, 0.1)
    use[found["piece"], found["language"]] += found["times"]
    return np.maximum(use / use.sum(axis=0), RAREST)


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", path: str | None = None,
          max_texts: int = MAX_TEXTS) -> Model:
    """A model of the languages in ``labelled``; rows without a language are left out."""
    path = path or vocabulary_path()
    marked = labelled.where(F.col(lang).isNotNull()).select(F.xxhash64(key).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in marked.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return Model([], [], np.zeros((0, 0)))
    languages, total = list(sizes), sum(sizes.values())
    share = F.element_at(F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, max_texts / n))]), F.col("lang"))
    drawn = marked.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
    words = stored(drawn.mapInPandas(_count_words, "lang string, word string, times long").groupBy("lang", "word").agg(F.sum("times").alias("times")))
    chances = np.full((len(pieces_of(path)), len(languages)), 1 / len(pieces_of(path)))
    for _ in range(EM_STEPS):
        chances = _step(words, languages, chances, path)
    return Model(languages, [n / total for n in sizes.values()], chances)


def text_scores(texts: list[str | None], model: Model, path: str, met: dict[str, int], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of every text in every language, and the grown table ``logs`` of the words in ``met``."""
    found = [words_of(t) for t in texts]
    new = [w for w in dict.fromkeys(w for words in found for w in words) if w not in met]
    parts, size = [logs], max(1, TABLE_NUMBERS // (STRETCH + 2) // len(model.languages))
    for at in range(0, len(new), size):
        parts.append(np.log(Lattice(new[at:at + size], path).word_chances(model.chances)))
    met.update(zip(new, range(len(logs), len(logs) + len(new))))
    logs = np.vstack(parts)
    scores = np.stack([logs[[met[w] for w in words]].sum(axis=0) for words in found]) if found else np.zeros((0, len(model.languages)))
    return scores + np.log(model.shares), logs


def predict(text: Column, spark: SparkSession, model: Model, path: str | None = None) -> Column:
    """Struct (lang, score) with the likeliest language of ``text`` and its probability among all learned ones."""
    path = path or vocabulary_path()
    shared = spark.sparkContext.broadcast(model)  # one number per piece and language

    @F.pandas_udf("lang string, score double")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        width = len(known.languages)
        met, logs = {}, np.zeros((0, width))
        for series in batches:
            lang, score = np.full(len(series), UNDETERMINED, dtype=object), np.zeros(len(series))
            rows = [i for i, t in enumerate(series) if t and _LETTER.search(t)] if width else []
            # Texts are scored in parts, so the words of a batch never pile up.
            for at in range(0, len(rows), 500):
                part = rows[at:at + 500]
                if logs.size > KEPT_NUMBERS:
                    met, logs = {}, np.zeros((0, width))
                scores, logs = text_scores([series.iat[i] for i in part], known, path, met, logs)
                best = scores.argmax(axis=1)
                lang[part] = [known.languages[b] for b in best]
                score[part] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return likeliest(text)


def held_out(key: str) -> Column:
    """Whether a row is kept apart from learning: one of four, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per row: ``key``, whether it is held out from learning, the predicted language and its probability."""
    model = learn(docs.where(~held_out(key)), key, text, lang)
    found = docs.select(F.col(key), held_out(key).alias("held_out"), predict(F.col(text), docs.sparkSession, model).alias("found"))
    return found.select(key, "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_language_report(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document."""
    return language_report(read_table(spark, base, "documents"))
