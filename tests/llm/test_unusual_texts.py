"""Long runs without a break, texts full of numbers and clashing columns.  All texts here are made up for the tests."""

import hashlib
import os
import random
import re
import time

from loomwork.llm import personal_data, toxicity, word_bpe

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)


def test_long_words_merge_like_short_ones(spark):
    from tokenizers import Tokenizer

    draw, library, encoder = random.Random(1), Tokenizer.from_file(WORD_BPE), word_bpe.encoder_for(WORD_BPE)
    for size in (2, 3, 30, 200):
        for letters in ("ab", "aeiountrs", "aaaab"):
            word = "".join(draw.choice(letters) for _ in range(size)) + encoder.word_end
            assert encoder.merge_long(word) == encoder.merge(word)
    texts = ["".join(draw.choice("thequickbrownfox") for _ in range(n)) for n in (255, 256, 257, 5_000)] + ["a" * 1_000_000, "é" * 3_000]
    started = time.monotonic()
    rows = word_bpe.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), WORD_BPE).collect()
    assert time.monotonic() - started < 60
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def _plain_spans(text):
    """Base spans by Python's own search."""
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[^0-9]", "", v)) <= 19 and _luhn(re.sub("[^0-9]", "", v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text, re.ASCII) if holds(m[0])]
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_texts_full_of_numbers_take_seconds(spark):
    draw = random.Random(9)
    pieces = ["12", "4111 1111 1111 1111", "10.0.0.1", "300.1.2.3", "+49 30 1234567", "a.b@c.example", "é", "1-2-3", "4", "x", "1.2.3.4.5.6.7.8.9", "  ", "5500-0000-0000-0004 7"]
    texts = ["; ".join(draw.choice(pieces) for _ in range(n)) for n in (0, 1, 5, 127, 128, 129, 700)] + [" ".join(draw.choice(pieces) for _ in range(400)) for _ in range(5)]
    texts += ["42, " * 250_000, "a@b.example 10.1.2.3 " * 4_000]
    started = time.monotonic()
    rows = personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect()
    assert time.monotonic() - started < 90
    for r in rows:
        assert r["base_sha256"] == hashlib.sha256(_plain_spans(texts[r["doc_id"]]).encode()).hexdigest()


def test_documents_may_have_the_columns_of_the_labels(spark):
    docs = spark.createDataFrame([(i, "vile filth " * 3 if i % 3 == 0 else "a calm day", 5, 1, "x") for i in range(60)],
                                 "doc_id long, text string, label int, toxic int, _key string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == {"a calm day"}


def test_long_broken_pages_take_linear_time():
    from loomwork.llm.main_text import lines_of

    start = time.monotonic()
    assert lines_of("<a " * 300_000) == [(" ".join(["<a"] * 300_000), 0)]
    assert lines_of("<a ' " * 200_000 + "><p>end</p>") == [("end", 0)]
    assert lines_of("text<script>" + "</script " * 50_000) == [("text", 0)]
    assert lines_of("it is <b isn't so</p><p title=x>next</p>") == [("it is <b isn't so", 0), ("next", 0)]
    assert time.monotonic() - start < 20
