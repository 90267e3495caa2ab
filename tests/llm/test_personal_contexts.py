"""Identifiers that only their labels give away.  All numbers and addresses here are made up for the tests."""

from loomwork.llm import personal_data


def test_new_finds_lead_to_new_labels(spark):
    national = [f"0499 555 65{i:02d}" for i in range(8)]
    texts = [f"phone: +1 499 555 66{i:02d} today" for i in range(6)]  # seeds
    texts += [f"phone: {n} today" for n in national[:7]]  # found in the first round
    texts += [f"hotline = {n} today" for n in national]  # the last one is found through the others
    texts += [f"order = 0499 777 65{i:02d} today" for i in range(8)]  # a label without any known value
    texts += [f"host: 10.0.0.{i}" for i in range(6)] + ["host: fe80::1:2"]
    found = {r["doc_id"]: r["spans"] for r in personal_data.span_report(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts[6:29], 6):
        at = text.index("0499")
        assert found[i] == ("" if "order" in text else f"phone:{at}:{at + 13}"), text
    assert found[len(texts) - 1] == "ip:6:15"


def test_labels_of_ordinary_values_stay_out(spark):
    texts = [f"see: +1 499 555 66{i:02d} now" for i in range(6)] + [f"see: chapter{i} now" for i in range(20)] + ["see: 0499 555 6503 now"]
    rows = personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id >= 6")
    assert {r["spans"] for r in rows.collect()} == {""}


def test_long_values_are_found_whole(spark):
    long = "x" * 200 + "@localhost"
    texts = [f"mail: a{i}@site.example" for i in range(6)] + [f"mail: {long} end"]
    found = personal_data.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 6").first()
    assert found["text"] == "mail: [EMAIL] end"
