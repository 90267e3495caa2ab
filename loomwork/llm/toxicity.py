"""Toxicity scores by weak supervision.

Many weak voters look at a text: each knows a word or the beginning of a word and votes if
it occurs, and again if it comes back.  The voters are mined from labelled texts.  A generative
model with two hidden classes then learns, by expectation maximisation, how often each voter
fires in either class, the given labels being one more fallible voter, and how strongly voters
agree beyond that.  Voters that repeat each other share their weight.  Its posterior
labels train a logistic regression on the votes, which scores all texts.

Mining and training use at most ``MAX_LABELLED`` labelled rows, drawn by a hash of their
key; scoring is one pass over all texts.  Language, source, key and label are never inputs
of a score.  NULL and empty texts get the score of a text without any vote.
Without a label of both classes there are no voters, and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.storage import stored, stored_table
from loomwork.sources.tables import read_table

MAX_LABELLED = 12_000
MAX_VOTERS = 60
# Candidates that reach the driver, best first.
MAX_CANDIDATES = 4_000
MIN_TEXTS = 5
# Terms that a task counts before it passes them on.
COUNTED_TERMS = 500_000
STEM_LETTERS = range(3, 9)
THRESHOLD = 0.3
EM_STEPS = 25

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Scorer:
    """Voters (a word, or a stem marked with *) and the weights of their votes."""

    voters: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def _terms(text: str | None) -> set[str]:
    """Words of a text in lower case, and their stems."""
    words = {w for w in _WORD.findall((text or "").lower()) if len(w) > 2}
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}


def votes(texts: list[str | None], voters: tuple[str, ...]) -> np.ndarray:
    """Per text and voter: whether it votes, then for all voters whether it does so twice or more."""
    whole = {v: i for i, v in enumerate(voters) if not v.endswith("*")}
    stems = {v[:-1]: i for i, v in enumerate(voters) if v.endswith("*")}
    sizes = sorted({len(s) for s in stems})
    known: dict[str, tuple[int, ...]] = {}
    counts = np.zeros((len(texts), len(voters)), dtype=np.int64)
    for row, text in enumerate(texts):
        for w in _WORD.findall((text or "").lower()):
            if (hits := known.get(w)) is None:
                hits = tuple(stems[w[:n]] for n in sizes if len(w) > n and w[:n] in stems) + ((whole[w],) if w in whole else ())
                known[w] = hits
            for i in hits:
                counts[row, i] += 1
    return np.hstack([counts >= 1, counts >= 2]).astype(float)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of either label that each term occurs in, summed in parts of bounded size."""
    def drain(counts: Counter) -> Iterator[pd.DataFrame]:
        while counts:
            part = [counts.popitem() for _ in range(min(len(counts), 20_000))]
            yield pd.DataFrame([(t, n if label else 0, 0 if label else n) for (t, label), n in part], columns=["term", "toxic", "clean"])

    counts: Counter = Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts.update((t, label) for t in _terms(text))
            if len(counts) > COUNTED_TERMS:
                yield from drain(counts)
    yield from drain(counts)


def mine_voters(labelled: DataFrame) -> tuple[str, ...]:
    """Words and stems that are much commoner in toxic texts; of terms that contain each other, the stronger one stays."""
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ()
    terms = labelled.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.ln((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.ln((F.col("clean") + 0.5) / (n_clean + 1))
    # At least ten times as common in toxic texts as in others, and in enough of them not to be chance.
    found = terms.where(F.col("toxic") >= MIN_TEXTS).withColumn("odds", odds).where("odds > 2.3 AND odds * toxic > 18").orderBy((F.col("odds") * F.col("toxic")).desc(), "term").limit(MAX_CANDIDATES).collect()
    chosen: list[str] = []
    for r in found:
        stem = r["term"].rstrip("*")
        if len(chosen) < MAX_VOTERS and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(r["term"])
    return tuple(chosen)


def posterior_labels(fired: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability of the toxic class for every row of votes, with the given labels as a last voter."""
    seen = np.hstack([fired, labels[:, None]])
    belief = 0.1 + 0.8 * labels
    for _ in range(EM_STEPS):
        weight = np.stack([1 - belief, belief])
        size = weight.sum(axis=1)
        rates = (weight @ seen + 0.1) / (size[:, None] + 10)
        # Agreement that the classes don't explain: correlation of what is left after each class's rate is taken off.
        rest = seen - belief[:, None] * rates[1] - (1 - belief[:, None]) * rates[0]
        spread = np.sqrt((rest * rest).mean(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        share = 1 / np.where(together > 0.1, together, 0).sum(axis=1)
        share[-1] = 1
        logits = np.log(size[1] / size[0]) + (seen * np.log(rates[1] / rates[0]) + (1 - seen) * np.log((1 - rates[1]) / (1 - rates[0]))) @ share
        belief = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    return belief


def logistic(features: np.ndarray, targets: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6), x.T @ (p - targets) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Scorer:
    """A scorer from the texts that ``labels`` (key, 0/1 label) marks."""
    marked = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropDuplicates(["_key"])
    sample = stored_table(marked.orderBy(F.xxhash64("_key"), "_key").limit(MAX_LABELLED))
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"))
    labelled = stored(texts.join(sample, F.col("_doc") == F.col("_key")).select("text", "label"))
    voters = mine_voters(labelled)
    if not voters:
        return Scorer((), (), -30.0)

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fired = votes(batch["text"].tolist(), voters)
            yield pd.DataFrame({"label": batch["label"], "votes": [np.packbits(row.astype(bool)).tobytes() for row in fired]})

    rows = labelled.mapInPandas(fire, "label int, votes binary").toPandas()  # at most MAX_LABELLED short rows
    fired = np.unpackbits(np.frombuffer(b"".join(map(bytes, rows["votes"])), dtype=np.uint8).reshape(len(rows), -1), axis=1)[:, :2 * len(voters)].astype(float)
    fitted = logistic(_features(fired), posterior_labels(fired, rows["label"].to_numpy(dtype=float)))
    return Scorer(voters, tuple(fitted[:-1].tolist()), float(fitted[-1]))


def _features(fired: np.ndarray) -> np.ndarray:
    """The votes, and how many voters vote at all and repeatedly."""
    half = fired.shape[1] // 2
    return np.hstack([fired, np.log1p(fired[:, :half].sum(axis=1, keepdims=True)), np.log1p(fired[:, half:].sum(axis=1, keepdims=True))])


def score(text: Column, scorer: Scorer) -> Column:
    """Probability that ``text`` is toxic."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            if scorer.voters:
                logits = _features(votes(series.tolist(), scorer.voters)) @ np.array(scorer.weights) + scorer.bias
            else:
                logits = np.full(len(series), scorer.bias)
            found = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pd.Series(np.where(found < 1e-12, 0.0, found), index=series.index)

    return scores(text)


def held_out(key: str) -> Column:
    """Whether a row is kept apart from training: one of four, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, whether it is held out from training, its score and the verdict."""
    scorer = train(docs, labels.where(~held_out(key)), key, text)
    scored = docs.select(F.col(key), held_out(key).alias("held_out"), score(F.col(text), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the scorer doesn't find toxic, unchanged."""
    scorer = train(docs, labels.where(~held_out(key)), key, text)
    return docs.where(score(F.col(text), scorer) < THRESHOLD)


def run_toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Score every document."""
    return toxicity_report(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
