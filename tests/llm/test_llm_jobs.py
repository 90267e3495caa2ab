"""Language-model jobs against the libraries, brute force and hand-made odd rows.  All texts here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomwork.llm import chat_format, main_text, order_minhash, packing, personal_data, piece_counts, quality, simhash, toxicity, word_bpe
from loomwork.llm.components import components

WORD_BPE = word_bpe.vocabulary_path()
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], piece_counts.VOCABULARY)
ODD_TEXTS = [
    None, "", "   \n", "a", "Hello  World's don't 123 café <|endoftext|> x", "É́ ǅ İ ẞ\xa0x ΣΑΣ", "a\x1cb \x00 x😀y !!?? ▁▁ <s>",
    "日本語テキスト" * 40, "ab" * 4000, "one two three four five " * 900, "one two three four five " * 900, "1.2.3.4 +49 30 12345678 a@b.example",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, kept string, base string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a column whose names clash with the jobs' own."""
    rows = [(i, t, None if i % 3 else "en", "s" if i % 2 else None, 0, "x", "y", "z") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_word_bpe_equals_the_library(odd, none):
    from tokenizers import Tokenizer

    library, found = Tokenizer.from_file(WORD_BPE), _by_key(word_bpe.token_digests(odd, WORD_BPE))
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == _sha(" ".join(map(str, ids)))
        assert found[i]["decoded_sha256"] == _sha(library.decode(ids, skip_special_tokens=False))
    assert word_bpe.token_digests(none, WORD_BPE).count() == 0
    both = word_bpe.decode_ids(word_bpe.encode_ids(odd, WORD_BPE), WORD_BPE)
    assert _by_key(both)[4]["decoded"].startswith("hello</w> world</w>")


def test_piece_counts_equal_the_library(odd, none):
    from sentencepiece import SentencePieceProcessor

    library, found = SentencePieceProcessor(model_file=PIECES), _by_key(piece_counts.piece_counts(odd, PIECES))
    for i, text in enumerate(ODD_TEXTS):
        assert found[i]["n_tokens"] == len(library.encode(text or "")) and found[i]["n_bytes"] == len((text or "").encode())
    assert piece_counts.piece_counts(none, PIECES).count() == 0
    draw = random.Random(3)
    texts = ["".join(draw.choice("aethnoi ▁  \n.é0") for _ in range(draw.randint(1, 60))) for _ in range(500)]
    assert piece_counts.counter_for(PIECES).count(texts) == [len(x) for x in library.encode(texts)]


def test_packing_places_every_id_once(odd, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_BPE)
    rows = packing.pack(odd, WORD_BPE, group_pieces=4).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]
        at = 0
        for r in (r for r in rows if r["doc_id"] == i):
            part = np.array(ids[r["start"]:r["start"] + r["length"]], dtype="<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.SEQUENCE_TOKENS
    assert packing.pack(none, WORD_BPE).count() == 0


def test_first_fit_decreasing_equals_a_scan():
    draw = random.Random(1)
    lengths = [draw.randint(1, 100) for _ in range(300)]
    bins, expected = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = next((b for b, used in enumerate(bins) if used + lengths[i] <= 100), len(bins))
        if b == len(bins):
            bins.append(0)
        expected[i] = b, bins[b]
        bins[b] += lengths[i]
    assert packing.first_fit_decreasing(lengths, 100) == expected


def test_any_four_positions_hold_a_posting_set():
    sets = simhash.posting_positions()
    assert all(any(set(s) <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_links_equal_brute_force(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for p in prints for _ in range(4)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    expected = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(odd, none):
    found = _by_key(simhash.near_duplicate_groups(odd))
    assert found[10]["component_id"] == 9 and found[1]["component_id"] == 0 and found[0]["fingerprint"] == "0" * 16
    kept = simhash.keep_one_per_group(odd.union(odd))
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash.near_duplicate_groups(none).count() == 0 and simhash.keep_one_per_group(none).count() == 0


def test_different_texts_under_one_key_stay(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (2, b), (None, a), (None, c), (None, c), (None, d)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, a), (1, b), (None, c), (None, d)} and len(kept) == 4


def test_order_fingerprints(odd, none):
    rows = _by_key(order_minhash.edit_report(odd))
    texts = [t or "" for t in ODD_TEXTS]
    for i, text in enumerate(texts):
        q = len(text) // 4
        assert rows[i]["edited_sha256"] == _sha(text[:len(text) - q] + texts[(i + 1) % len(texts)][:q]) and rows[i]["n_chars"] == len(text)
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[9]["fingerprint"] == rows[10]["fingerprint"] and rows[9]["near_next"] == 1
    assert order_minhash.edit_report(none).count() == 0


def test_order_fingerprints_notice_order(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(600)]
    turned = words[300:] + words[:300]
    row = spark.createDataFrame([(" ".join(words), " ".join(turned), " ".join(words[:540]))], "a string, b string, c string").select(
        *[order_minhash.signature(F.col(c)).alias(c) for c in "abc"])
    turned_likeness, cut_likeness = row.select(order_minhash.likeness(F.col("a"), F.col("b")), order_minhash.likeness(F.col("a"), F.col("c"))).first()
    # The turned text has the same k-mers but for two, so only their order tells it apart.
    assert cut_likeness > 0.85 > turned_likeness


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits)) or (kind == "phone" and 10 <= len(digits) <= 15)):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_personal_data(spark, none):
    texts = [
        None, "", "a@b.c_foo@x.y", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4", "4111 1111-1111 1111 4111111111111112", "+1+1 222 333 4444 é😀 +49 (30) 123456789.",
        "9" * 20000, "a" * 30000 + "@b.c", "1 " * 9000, "@@a@@b.c.@d.e a..b@c", "12.12.12.12@x.example",
        *[f"write or call, phone: +1 (499) 555-65{i:02d} today" for i in range(9)], "phone: 0499 555 6503 today", "phone: none", "fax: 0499 555 6503",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = _by_key(personal_data.span_report(docs))
    for i, text in enumerate(texts):
        assert rows[i]["base_sha256"] == _sha(_base_spans(text or "")), text[:60]
    assert [rows[i]["spans"] for i in (20, 21, 22)] == ["phone:7:20", "", ""]
    masked = _by_key(personal_data.mask(docs))
    assert masked[0]["text"] is None and masked[20]["text"] == "phone: [PHONE] today" and masked[22]["text"] == texts[22]
    assert personal_data.span_report(none).count() == 0 and personal_data.mask(none).columns == none.columns


def _statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_equal_a_count(odd, none):
    rows = _by_key(quality.quality_report(odd))
    for i, text in enumerate(ODD_TEXTS):
        text = (text or "")
        if len(text) < 9000:
            r = rows[i]
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _statistics(text)
    assert rows[9]["base_failed"] and not rows[9]["kept"]
    assert quality.quality_report(none).count() == 0 and quality.keep_good(none).columns == none.columns


def test_outliers_go_and_peers_stay(spark):
    draw = random.Random(4)

    def text(mark=""):
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) + mark for _ in range(draw.randint(60, 300)))

    rows = [(i, text("***" if i % 10 == 0 else ""), "en", "s") for i in range(400)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i in range(400) if i % 10}


def test_outliers_of_small_groups_go(spark):
    draw = random.Random(5)

    def text(mark):
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) + mark for _ in range(draw.randint(60, 300)))

    def kept(rows):
        return {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}

    # A small source and a small language beside a large source, then a table that is small as a whole.
    rows = [(i, text("***" if i % 10 == 0 else ""), "es" if i < 20 else "en", None if i < 40 else "s") for i in range(300)]
    good = {i for i in range(300) if i % 10}
    assert kept(rows) == good
    assert kept(rows[:40]) == {i for i in good if i < 40}


def test_toxicity_on_held_out_rows(spark, sf001, data_root, none):
    rows = toxicity.run_toxicity_report(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic IS NOT NULL")
    hits = {(r["toxic"], r["predicted"]): r["count"] for r in rows.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] / (hits[1, 1] + hits.get((1, 0), 0)) > 0.85
    assert hits.get((0, 1), 0) / (hits[0, 0] + hits.get((0, 1), 0)) < 0.01
    assert toxicity.toxicity_report(none, labels.limit(0)).count() == 0


def test_page_lines_and_neighbours(spark):
    page = "<div>Home News Sport</div><p>Story {0} is long enough to be an article of its own.<p>Its second &amp; last line {0}</p><div>All rights reserved</div>"
    rows = [(i, f"https://site.example/a/{i}", page.format(i)) for i in range(5)]
    rows += [(7, "https://other.example/1", "<nav>x</nav><article class='comment'>no</article><main><h1>T</h1>a<br>b<form><p>f</p></form></main><footer>c</footer>"),
             (8, None, None), (9, "https://site.example/b", ""), (10, "https://site.example/c", "<article><p>All rights reserved</p></article>")]
    found = _by_key(main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[i]["text"] for i in range(5)] == [f"Story {i} is long enough to be an article of its own.\nIts second & last line {i}" for i in range(5)]
    assert [found[i]["text"] for i in (7, 8, 9, 10)] == ["T\na b", "", "", "All rights reserved"]
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_with_articles_tell_the_fixtures_of_their_site(spark):
    fixtures = "<div>Home News Sport</div>{0}<div>All rights reserved</div>"
    bodies = ["<article><p>A story of some length.</p><p>Shared quotation.</p></article>", "<p>A list of all our stories and where to find them.</p>",
              "<article><p>Another story, also of some length.</p><p>Shared quotation.</p></article>"]
    rows = [(i, f"https://site.example/{i}", fixtures.format(body)) for i, body in enumerate(bodies)]
    found = _by_key(main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[i]["text"] for i in range(3)] == [
        "A story of some length.\nShared quotation.", "A list of all our stories and where to find them.", "Another story, also of some length.\nShared quotation."]


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(6)
    for _ in range(200):
        a, b = ([draw.randint(0, 4) for _ in range(draw.randint(0, 9))] for _ in range(2))
        longest = next(n for n in range(len(a), -1, -1) for c in combinations(a, n) if _is_subsequence(c, b))
        found = main_text.common_lines(a, b)
        assert len(found) == longest and found == sorted(found) and _is_subsequence([a[i] for i in found], b)


def _is_subsequence(c, b):
    rest = iter(b)
    return all(x in rest for x in c)


def test_transcripts(spark):
    text = "System: be brief\nUser: what is Spark?\nand why?\n- fast\n\nAssistant: an engine\nfor data\nHuman: thanks"
    assert chat_format.parse(text) == [("system", "be brief"), ("user", "what is Spark?\nand why?\n- fast"), ("assistant", "an engine\nfor data"), ("user", "thanks")]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "conv_id long, transcript string")
    found = _by_key(chat_format.format_chats(rows, ["conv_id"]), "conv_id")
    assert found[1]["rendered"].startswith("<|system|>\nbe brief\n<|end|>\n<|user|>") and found[2]["turns"] == [] and found[3]["rendered"] == ""


def test_pipeline_keeps_columns_until_packing(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
