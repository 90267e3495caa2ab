"""Language identification against brute force and held-out texts.  All small texts here are made up for the tests."""

import numpy as np
import pytest

from loomwork.llm import language_id
from loomwork.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score double, found string, held_out string"


def _all_segmentations(word, chances):
    """Sum over every way to cut ``word`` into known pieces, unknown letters being a piece of their own."""
    if not word:
        return 1.0
    total = 0.0
    for size in range(1, len(word) + 1):
        piece = word[:size]
        chance = chances.get(piece, chances[""] if size == 1 else None)
        if chance is not None:
            total += chance * _all_segmentations(word[size:], chances)
    return total


def test_forward_pass_sums_all_segmentations():
    path = language_id.vocabulary_path()
    pieces = language_id.pieces_of(path)
    chances = np.random.default_rng(5).random((len(pieces), 2))
    words = ["the", "a", "nation", "straße", "éèç", "日本", "ʘx", "xx"]
    lattice = language_id.Lattice(words, path)
    found = lattice.word_chances(chances)
    for at in range(2):
        known = dict(zip(pieces, chances[:, at]))
        expected = [_all_segmentations("▁" + w, known) for w in words]
        assert np.allclose(found[:, at], expected, rtol=1e-12)
        one = chances[:, [at]]
        assert np.allclose(lattice.backward(one)[0, :, 0], expected, rtol=1e-12)
    # The expected use is the derivative of the log probability.
    use, piece = lattice.expected_use(chances[:, [0]], np.ones(len(words))), pieces.index("on")
    raised = chances[:, [0]].copy()
    raised[piece] *= 1 + 1e-6
    gain = np.log(lattice.word_chances(raised)).sum() - np.log(lattice.word_chances(chances[:, [0]])).sum()
    assert use[piece] == pytest.approx(gain / 1e-6, rel=1e-3)


def test_held_out_texts_are_recognised(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = language_id.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98


def test_odd_texts(spark):
    texts = ["the cat and the dog", "der Hund und die Katze", None, "", "123 ½ ?!", "日本語" * 30_000, "x" * 1_000_000, "THE DOG", "the cat and the dog"]
    known = [(100 + i, t, lang, 0.0, "x", "y") for i, (t, lang) in enumerate([("the dog and the cat sat", "en"), ("der Hund und die Katze sind", "de"), (None, "de"), ("le chien", None)] * 20)]
    docs = spark.createDataFrame([(i, t, None, 0.0, "x", "y") for i, t in enumerate(texts)] + known, SCHEMA)
    rows = language_id.language_report(docs).collect()
    assert len(rows) == len(texts) + len(known)
    found = {r["doc_id"]: r for r in rows}
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3, 4, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert found[5]["lang_pred"] in ("en", "de") and found[6]["lang_pred"] in ("en", "de") and found[0]["score"] == found[8]["score"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.language_report(docs.limit(0)).count() == 0
    assert {r["lang_pred"] for r in language_id.language_report(docs.where("lang is null")).collect()} == {"und"}
