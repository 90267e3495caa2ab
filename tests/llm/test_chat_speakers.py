"""Transcripts whose speakers go by names of their own, or by none.  All chats here are made up for the tests."""

import random
from itertools import product

import numpy as np

from loomwork.llm import chat_format
from loomwork.llm.chat_format import parse


def test_every_name_keeps_its_role():
    text = "Anna: hi\nBen: hello\nwhat is it?\nAnna: a question\nAnna: and one more\nBen: go on"
    assert parse(text) == [
        ("user", "hi"), ("assistant", "hello\nwhat is it?"), ("user", "a question"), ("user", "and one more"), ("assistant", "go on")]


def test_names_inside_marked_turns_are_text():
    assert parse("User: compare them\nPros: fast\nCons: large\nAssistant: done") == [("user", "compare them\nPros: fast\nCons: large"), ("assistant", "done")]
    assert parse("Note: this is plain text\nof two lines") == [("user", "Note: this is plain text\nof two lines")]


def test_unmarked_dialogue_is_split_by_its_questions():
    text = "How do I read a file?\nUse open.\nAnd how do I close it?\nCall close.\nIt takes nothing."
    assert parse(text) == [
        ("user", "How do I read a file?"), ("assistant", "Use open."), ("user", "And how do I close it?"), ("assistant", "Call close.\nIt takes nothing.")]


def test_viterbi_equals_trying_all_paths():
    draw, roles = random.Random(9), len(chat_format.ROLES)
    emit = np.log(np.vstack([chat_format.OPENING, chat_format.LATER]))

    def likelihood(path, features):
        found = np.log(chat_format.FIRST[path[0]]) + emit[path[0], features[0]]
        for a, b, f in zip(path, path[1:], features[1:]):
            if b >= roles and b % roles != a % roles:
                return -np.inf
            found += emit[b, f] + np.log(1 - chat_format.TURN_ENDS if b >= roles else chat_format.TURN_ENDS * chat_format.NEXT[a % roles][b])
        return found

    for _ in range(15):
        features = [draw.randrange(len(chat_format.FEATURES)) for _ in range(5)]
        best = max(likelihood(p, features) for p in product(range(2 * roles), repeat=5) if p[0] < roles)
        assert abs(likelihood(chat_format.viterbi(features), features) - best) < 1e-9


def test_odd_transcripts(spark):
    rows = [(1, "Anna: a\nBen: b", "x"), (1, "Anna: a\nBen: b", "x"), (2, "\n \n", "x"), (3, "word " * 100_000, None)]
    schema = "conv_id long, transcript string, roles string"
    found = chat_format.format_chats(spark.createDataFrame(rows, schema), ["conv_id"]).orderBy("conv_id").collect()
    assert [r["roles"] for r in found] == [["user", "assistant"]] * 2 + [[], ["user"]]
    assert chat_format.format_chats(spark.createDataFrame([], schema), ["conv_id"]).count() == 0
