"""Visit parsing and sessionization on small hand-made logs with awkward rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loomwork.operators import clickstream as cs

C1, C2, C3 = "a" * 32, "b" * 32, "c" * 32

# Invented log lines for the test: header, blank, bad shapes and times, unknown types,
# tied times, gaps of exactly 1800 and 1801 s, a click before the first pageview, a repeat.
LINES = [
    "#log_type|log_server_time|cookie|ip|url",
    "",
    "   ",
    f"pageview|2024-03-01 12:00:00|{C1}|10.0.0.2|https://www.shopfront.test/a",
    f"click|2024-03-01 12:00:00|{C1}|10.0.0.1|https://www.shopfront.test/b",
    f"click|2024-03-01 12:30:00|{C1}|10.0.0.1|https://www.shopfront.test/c",
    f"pageview|2024-03-01 13:00:01|{C1}|10.0.0.3|https://news.dailyleaf.test/d",
    f"pageview|2024-03-01 13:00:01|{C1}|10.0.0.3|https://news.dailyleaf.test/d",
    f"click|2024-03-01 09:00:00|{C2}|10.0.0.9|https://m.quickcart.test/x",
    f"PageView|2024-03-01 09:10:00|{C2}|10.0.0.9|https://m.quickcart.test/y",
    f"impression|2024-03-01 09:10:00|{C2}|10.0.0.9|https://m.quickcart.test/y",
    f"pageview|2024-03-01 9:10:00|{C2}|10.0.0.9|https://m.quickcart.test/y",
    f"pageview|2024-02-30 09:10:00|{C2}|10.0.0.9|https://m.quickcart.test/y",
    f"pageview|2024-03-01 09:10:00|{C2}|10.0.0.9",
    f"pageview|2024-03-01 09:10:00|{C2}|10.0.0.9|https://m.quickcart.test/y|extra",
    f"click|2024-03-01 23:50:00|{C3}|10.0.0.7|https://other.test/p",
    f"pageview|2024-03-02 00:10:00|{C3}|10.0.0.7|https://other.test/q",
]


def _lines(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_parse_keeps_only_valid_pageviews_and_clicks(spark):
    events = cs.parse_visits(_lines(spark))
    assert events.count() == 8
    assert {r[0] for r in events.select("log_type").distinct().collect()} == {"pageview", "click"}


def test_parse_metrics_adds_up(spark):
    m = {r["outcome"]: r["lines"] for r in cs.parse_metrics(_lines(spark)).collect()}
    assert m == {"header": 1, "blank": 2, "pageview": 4, "click": 4, "other_type": 2, "bad_time": 2, "bad_fields": 2}
    assert sum(m.values()) == len(LINES)


def test_gap_rule_exact_1800_stays_1801_splits(spark):
    tagged = cs.sessionize_gap(cs.parse_visits(_lines(spark)), bucket_seconds=600)
    c1 = tagged.filter(F.col("cookie") == C1).orderBy("log_time").collect()
    assert [r["session_no"] for r in c1] == [1, 1, 1, 2, 2]
    assert c1[3]["session_start"] == datetime(2024, 3, 1, 13, 0, 1)


def test_gap_rule_crosses_midnight_and_buckets(spark):
    events = cs.parse_visits(_lines(spark))
    for bucket in (60, 600, 3600, 86400):
        tagged = cs.sessionize_gap(events, gap_seconds=7200, bucket_seconds=bucket)
        c3 = tagged.filter(F.col("cookie") == C3).select("session_no").collect()
        assert sorted(r[0] for r in c3) == [1, 1]


def test_gap_sessions_equal_a_walk_through_each_cookie(spark):
    # Invented events: tied and repeated ones, times before 1970, and rows without a cookie or a time.
    rng, start = random.Random(3), datetime(1969, 12, 31, 23)
    rows = [(rng.choice(["a", "b", "", None]), start + timedelta(seconds=rng.choice([rng.randrange(60), rng.randrange(90_000)])), str(i % 7)) for i in range(400)]
    rows += rows[:40] + [("a", None, "x"), (None, None, "y")]
    events = spark.createDataFrame(rows, "cookie string, log_time timestamp_ntz, url string")
    for gap, bucket in ((0, 3600), (7, 3), (600, 3600), (1800, 3600), (1800, 86400), (7200, 3600)):
        expected = []
        for cookie in ("a", "b", ""):
            # Events without a time are left out, but take a cookie's first number.
            last, first, number = None, None, int(any(r[0] == cookie and r[1] is None for r in rows))
            for _, time, url in sorted(r for r in rows if r[0] == cookie and r[1]):
                if last is None or (time - last).total_seconds() > gap:
                    first, number = time, number + 1
                last = time
                expected.append((cookie, time, url, first, number))
        tagged = cs.sessionize_gap(events, gap_seconds=gap, bucket_seconds=bucket)
        found = [tuple(r) for r in tagged.select("cookie", "log_time", "url", "session_start", "session_no").collect()]
        assert sorted(found) == sorted(expected), (gap, bucket)


def test_session_summary(spark):
    labels = spark.createDataFrame([(C1, "premium"), (C1, None), (C1, "regular")], "cookie string, label string")
    s = cs.build_sessions(cs.parse_visits(_lines(spark)), labels).orderBy("cookie", "session_server_time").collect()
    first = s[0]
    assert first["cookie"] == C1 and first["ip"] == "10.0.0.1"
    assert first["landing_url"] == "https://www.shopfront.test/a" and first["domain_label"] == "level1"
    assert (first["pageview_count"], first["click_count"]) == (1, 2)
    assert first["cookie_label"] == "premium"
    assert s[1]["pageview_count"] == 2 and s[1]["domain_label"] == "level2"
    click_only = [r for r in s if r["cookie"] == C2][0]
    assert click_only["landing_url"] == "-" and click_only["domain"] == "-" and click_only["cookie_label"] == "-"


def test_marker_rule(spark):
    m = cs.sessionize_marker(cs.parse_visits(_lines(spark)), bucket_seconds=600)
    c1 = sorted((r["session_start"], r["pageview_count"], r["click_count"]) for r in m.filter(F.col("cookie") == C1).collect())
    assert c1 == [
        (datetime(2024, 3, 1, 12, 0), 1, 2),
        (datetime(2024, 3, 1, 13, 0, 1), 1, 0),
        (datetime(2024, 3, 1, 13, 0, 1), 1, 0),
    ]
    c2 = m.filter(F.col("cookie") == C2).collect()
    assert [(r["pageview_count"], r["click_count"], r["landing_url"]) for r in c2] == [(0, 1, "-")]


def test_marker_sessions_equal_a_walk_through_each_cookie(spark):
    # Invented events: tied and repeated ones, and rows without a cookie, a time or a url.
    rng, start = random.Random(5), datetime(2024, 3, 1, 22)
    rows = [(rng.choice(["a", "b", "c", "", None]), start + timedelta(seconds=rng.choice([rng.randrange(40), rng.randrange(30_000)])),
             "pageview" if rng.random() < 0.3 else "click", rng.choice(["/x", "/y", "/z", None])) for _ in range(500)]
    rows += rows[:50] + [("a", None, "pageview", "/x"), ("a", None, "click", "/x"), ("only clicks", start, "click", "/x"), ("only clicks", start + timedelta(hours=9), "click", "/x")]
    expected, latest = [], {}
    for cookie, time, kind, url in sorted(rows, key=lambda r: (str(r[1]), r[2] == "click", r[3] or "")):
        if kind == "pageview":
            expected.append([cookie, time, 1, 0, url])
            if time:
                latest[cookie] = expected[-1]
        elif cookie is not None and time:
            if cookie not in latest:
                latest[cookie] = [cookie, time, 0, 0, "-"]
                expected.append(latest[cookie])
            # A pageview without a url takes no clicks.
            latest[cookie][3] += latest[cookie][4] is not None
    events = spark.createDataFrame(rows, "cookie string, log_time timestamp_ntz, log_type string, url string")
    for bucket in (20, 3600, 86400):
        found = cs.sessionize_marker(events, bucket_seconds=bucket).select("cookie", "session_start", "pageview_count", "click_count", "landing_url").collect()
        assert sorted(map(repr, map(list, found))) == sorted(map(repr, expected)), bucket


def test_hot_key_layout_and_quarantine(spark):
    events = cs.parse_visits(_lines(spark))
    laid = cs.hot_key_layout(events, share=0.3)
    assert {r[0] for r in laid.select("layout_key").distinct().collect()} == {C1, "__other__"}
    q = cs.visit_quarantine(_lines(spark))
    assert q.count() == len(LINES) - 3
    assert q.filter(F.col("corrupt").isNotNull()).count() == 4


def test_no_python_in_session_plan(spark):
    plan = cs.build_sessions(cs.parse_visits(_lines(spark)), spark.createDataFrame([], "cookie string, label string"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def test_funnel_takes_steps_in_order(spark):
    # Invented visits; each cookie's pages with their minute.
    visits = {
        "in order": [("item", 0), ("cart", 1), ("checkout", 2)],
        "at one time": [("checkout", 0), ("cart", 0), ("item", 0)],
        "cart too early": [("cart", 0), ("item", 1), ("checkout", 2)],
        "cart twice": [("cart", 0), ("item", 1), ("checkout", 2), ("cart", 3), ("checkout", 4)],
        "new session between": [("item", 0), ("cart", 31)],
        "like an item": [("items", 0), ("Item", 1), ("", 2), ("x/item", 3)],
        "only a click": [],
    }
    lines = [f"pageview|2024-03-01 12:{m:02d}:00|{c}|10.0.0.1|https://{'shop' if i % 2 else 'news'}.test/{page}/7?x=/cart/"
             for i, (c, pages) in enumerate(visits.items()) for page, m in pages]
    lines += ["click|2024-03-01 12:00:00|only a click|10.0.0.1|https://shop.test/item?x=1"]
    events = cs.parse_visits(spark.createDataFrame([(x,) for x in lines + lines[:4]], "line string"))
    found = {r["domain"]: tuple(r)[1:] for r in cs.visit_funnel(events).collect()}
    assert found == {"news.test": (4, 3, 1, 1, 0.25), "shop.test": (3, 2, 2, 2, 2 / 3), "-": (1, 1, 0, 0, 0.0)}


def test_funnel_of_rows_with_nulls(spark):
    # Invented visits: rows without a cookie or a time are left out, rows without a url or a type still belong to their session.
    at = datetime(2024, 3, 1, 12)
    rows = [("pageview", at, "a", "https://shop.test/item"), ("pageview", at, None, "https://shop.test/item"), ("pageview", None, "a", "https://shop.test/cart"),
            ("click", at, "a", None), ("pageview", at, "b", None), (None, at, "b", "https://shop.test/item")]
    events = spark.createDataFrame(rows, "log_type string, log_time timestamp_ntz, cookie string, url string")
    events = events.select("*", F.lit("10.0.0.1").alias("ip"), F.col("log_time").cast("string").alias("log_server_time"))
    found = {r["domain"]: tuple(r)[1:] for r in cs.visit_funnel(events).collect()}
    assert found == {"shop.test": (1, 1, 0, 0, 0.0), "-": (1, 1, 0, 0, 0.0)}
