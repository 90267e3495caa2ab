"""Clickstream: parse visit log lines, cut them into sessions and report on them.

Visit lines look like ``log_type|yyyy-MM-dd HH:mm:ss|cookie|ip|url``.  Only
``pageview`` and ``click`` lines (exact case) with a parseable time are events.

Sessionization is written to survive a cookie that holds a large share of all
events: instead of one window over each whole cookie (which would put a hot
cookie in one task), events are grouped per (cookie, time bucket) and the
bucket boundaries are stitched together through a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import epoch_seconds_ntz, hour_of, strict_second_time, url_host
from loomwork.session import output_dir, work_dir
from loomwork.sources.tables import read_table

EVENT_TYPES = ("pageview", "click")

# Landing hosts and their labels.
DOMAIN_LABELS = {
    "www.shopfront.test": "level1",
    "news.dailyleaf.test": "level2",
    "www.videoharbor.test": "level3",
    "m.quickcart.test": "level4",
}

# Weights of cookie labels when scoring a landing domain; other labels weigh 0.
LABEL_WEIGHTS = {"premium": 10, "regular": 6}

DEFAULT_BUCKET_SECONDS = 3600


def _fields(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with its outcome: header, blank, bad_fields, bad_time, other_type, pageview or click.

    Adds the split fields and the parsed time so later steps need not re-parse."""
    parts = _fields(F.col(line))
    typed = (
        lines.select(F.col(line).alias("line"))
        .withColumn("_parts", parts)
        .withColumn("log_type", F.get(F.col("_parts"), 0))
        .withColumn("log_server_time", F.get(F.col("_parts"), 1))
        .withColumn("cookie", F.get(F.col("_parts"), 2))
        .withColumn("ip", F.get(F.col("_parts"), 3))
        .withColumn("url", F.get(F.col("_parts"), 4))
        .withColumn("log_time", strict_second_time(F.col("log_server_time")))
    )
    outcome = (
        F.when(F.col("line").startswith("#"), "header")
        .when(F.col("line").rlike(r"(?U)^\s*$"), "blank")
        .when(F.size("_parts") != 5, "bad_fields")
        .when(F.col("log_time").isNull(), "bad_time")
        .when(~F.col("log_type").isin(*EVENT_TYPES), "other_type")
        .otherwise(F.col("log_type"))
    )
    return typed.withColumn("outcome", outcome).drop("_parts")


def parse_visits(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed visit events: one row per valid pageview or click line, repeats kept."""
    return (
        classify_lines(lines, line)
        .filter(F.col("outcome").isin(*EVENT_TYPES))
        .select("log_type", "log_server_time", "log_time", "cookie", "ip", "url")
    )


def well_formed_requests(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with five fields and a parseable time, of any log type (headers excluded)."""
    return classify_lines(lines, line).filter(F.col("outcome").isin("other_type", *EVENT_TYPES))


def parse_metrics(lines: DataFrame, line: str = "line") -> DataFrame:
    """How many lines fell into each parse outcome; the counts add up to all lines."""
    return classify_lines(lines, line).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- sessions


def _bucketed(events: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    return events.withColumn("_bucket", F.floor(epoch_seconds_ntz(F.col(ts)) / F.lit(bucket_seconds)).cast("long"))


def sessionize_gap(
    events: DataFrame,
    gap_seconds: int = 1800,
    key: str = "cookie",
    ts: str = "log_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Tag each event with ``session_start`` and ``session_no`` under the gap rule.

    A session starts at a key's first event and wherever the time since the
    previous event is strictly greater than ``gap_seconds``; equal times never
    split.  Events are grouped into time buckets of at most ``bucket_seconds``, and
    never longer than the gap, so no session can start inside a bucket but at its
    first event.  The first and last second of each bucket then decide all sessions,
    and a key's window holds one small row per bucket however busy the key is.
    Events without a key or time are left out.
    """
    timed = _bucketed(events, key, ts, min(bucket_seconds, gap_seconds + 1))
    second = epoch_seconds_ntz(F.col(ts))
    buckets = timed.groupBy(key, "_bucket").agg(F.min(second).alias("_first"), F.max(second).alias("_last"))

    w = Window.partitionBy(key).orderBy("_bucket")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("_last").over(w)
    buckets = buckets.withColumn("_starts", previous.isNull() | (F.col("_first") - previous > gap_seconds)).select(
        key,
        "_bucket",
        F.max(F.when(F.col("_starts"), F.col("_first"))).over(upto).alias("_start"),
        F.count_if("_starts").over(upto).cast("int").alias("session_no"),
    )
    tagged = timed.join(buckets, [key, "_bucket"])
    session_start = F.timestamp_add("SECOND", F.col("_start") - second, F.col(ts))
    return tagged.withColumn("session_start", session_start).drop("_bucket", "_start")


def sessionize_marker(
    events: DataFrame,
    key: str = "cookie",
    ts: str = "log_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sessions that start at every pageview; clicks join the latest earlier pageview's session.

    Clicks before a key's first pageview form one leading session (landing url '-').
    At equal times pageviews sort before clicks, then by url.  One row per session.

    So the clicks of a second belong to the last pageview of the latest second that has one.
    Windows run over the distinct seconds of a key, per time bucket, and hold at most ``bucket_seconds``
    rows however busy the key is; only the pageviews themselves are shuffled with their urls."""
    is_pv = F.col("log_type") == "pageview"
    seconds = events.where(F.col(key).isNotNull()).groupBy(key, ts).agg(F.count_if(is_pv).alias("_pvs"), F.count_if(~is_pv).alias("_clicks"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = _bucketed(seconds, key, ts, bucket_seconds).withColumn("_start", F.max(F.when(F.col("_pvs") > 0, F.col(ts))).over(so_far))

    # Clicks before a bucket's first pageview belong to the last pageview of the buckets before, if there is one.
    # A bucket's last second knows them all, so it stands for the bucket.
    early = F.col("_start").isNull()
    carried = seconds.select(
        key,
        "_bucket",
        F.col("_start").alias("_last"),
        F.min(F.when(early, F.col(ts))).over(so_far).alias("_first"),
        F.sum(F.when(early & F.col(ts).isNotNull(), F.col("_clicks"))).over(so_far).alias("_clicks"),
        F.lead("_bucket").over(in_bucket).alias("_next"),
    ).where("_next IS NULL")
    buckets = Window.partitionBy(key).orderBy("_bucket")
    carried = carried.withColumn("_start", F.max("_last").over(buckets.rowsBetween(Window.unboundedPreceding, -1)))

    # The leading session ends in the first bucket with a pageview, or in a key's last bucket.
    to_here = buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leading = carried.select(
        key,
        F.min("_first").over(to_here).alias("session_start"),
        F.lit(0).alias("pageview_count"),
        F.sum("_clicks").over(to_here).cast("int").alias("click_count"),
        F.lit("-").alias("landing_url"),
        (early & (F.col("_last").isNotNull() | F.lead("_bucket").over(buckets).isNull())).alias("_ends"),
    ).where("_ends AND session_start IS NOT NULL").drop("_ends")

    carried = carried.where("_first IS NOT NULL")
    clicks = seconds.select(key, "_start", "_clicks").unionByName(carried.select(key, "_start", "_clicks")).where("_start IS NOT NULL AND _clicks > 0")
    views = events.where(is_pv).select(key, F.col(ts).alias("_start"), "url").unionByName(clicks, allowMissingColumns=True)
    second = Window.partitionBy(key, "_start")
    last = F.row_number().over(second.orderBy(F.col("_clicks").asc_nulls_first(), F.col("url").desc_nulls_last())) == 1
    taken = F.when(last & F.col("url").isNotNull(), F.sum("_clicks").over(second))
    views = views.withColumn("_taken", F.coalesce(taken, F.lit(0)).cast("int")).where("_clicks IS NULL")
    return views.select(
        key, F.col("_start").alias("session_start"), F.lit(1).alias("pageview_count"), F.col("_taken").alias("click_count"), F.col("url").alias("landing_url")).unionByName(leading)


def resolve_cookie_labels(labels: DataFrame) -> DataFrame:
    """One label per cookie: the smallest non-null label as given; NULL if a cookie has none."""
    return labels.groupBy("cookie").agg(F.min("label").alias("cookie_label"))


def summarize_sessions(tagged: DataFrame) -> DataFrame:
    """One row per (cookie, session_start) from gap-tagged events.

    Start time and ip of the earliest event (ties: smallest ip), landing url of the
    earliest pageview (ties: smallest url) and its host, pageview and click counts.
    All aggregates are partial-aggregatable, so a hot session does not pile up in one task.
    """
    at_start = F.col("log_time") == F.col("session_start")
    pv = F.col("log_type") == "pageview"
    s = tagged.groupBy("cookie", "session_start").agg(
        F.min(F.when(at_start, F.col("log_server_time"))).alias("session_server_time"),
        F.min(F.when(at_start, F.col("ip"))).alias("ip"),
        F.min(F.when(pv, F.struct(F.col("log_time"), F.col("url")))).alias("_landing"),
        F.count_if(pv).cast("int").alias("pageview_count"),
        F.count_if(F.col("log_type") == "click").cast("int").alias("click_count"),
    )
    host = url_host(F.col("_landing.url"))
    return (
        s.withColumn("landing_url", F.coalesce(F.col("_landing.url"), F.lit("-")))
        .withColumn("domain", F.coalesce(host, F.lit("-")))
        .drop("_landing")
    )


def domain_label(domain: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in DOMAIN_LABELS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, domain), F.lit("-"))


def build_sessions(events: DataFrame, labels: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Labelled sessions from typed events and raw cookie labels."""
    sessions = summarize_sessions(sessionize_gap(events, gap_seconds))
    resolved = resolve_cookie_labels(labels)
    out = sessions.join(resolved, "cookie", "left")
    session_id = F.sha2(F.concat_ws("|", F.col("cookie"), F.col("session_start").cast("string")), 256)
    return out.select(
        session_id.alias("session_id"),
        "session_server_time",
        "cookie",
        F.coalesce(F.col("cookie_label"), F.lit("-")).alias("cookie_label"),
        "ip",
        "landing_url",
        "pageview_count",
        "click_count",
        "domain",
        domain_label(F.col("domain")).alias("domain_label"),
    )


def session_etl(spark: SparkSession, lines: DataFrame, labels: DataFrame, out: str, fmt: str = "parquet") -> DataFrame:
    """Parse, sessionize and label; write ``out/logs`` and ``out/sessions``, replacing earlier output.

    Returns the sessions table as written."""
    events = parse_visits(lines)
    events.write.mode("overwrite").format(fmt).save(f"{out}/logs")
    logs = spark.read.format(fmt).load(f"{out}/logs")
    build_sessions(logs, labels).write.mode("overwrite").format(fmt).save(f"{out}/sessions")
    return spark.read.format(fmt).load(f"{out}/sessions")


def domain_scores(sessions: DataFrame) -> DataFrame:
    """Sum of cookie-label weights of each landing domain's sessions, and the session count."""
    weights = F.create_map(*[F.lit(x) for kv in LABEL_WEIGHTS.items() for x in kv])
    w = F.coalesce(F.element_at(weights, F.col("cookie_label")), F.lit(0)).cast("long")
    return sessions.groupBy("domain").agg(F.sum(w).alias("score"), F.count(F.lit(1)).alias("sessions"))


FUNNEL = ("item", "cart", "checkout")


def visit_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL, gap_seconds: int = 1800) -> DataFrame:
    """Per landing domain: its sessions, those that reached each page of ``steps`` in order, and the share that reached the last.

    A session's time at a step is that of its first event on the page at or after its time at
    the step before.  Each step is one aggregate over that page's events, so no session is ever held whole."""
    work_dir(events.sparkSession)
    session = ["cookie", "session_start"]
    page = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?]*/([^/?]*)", 1)
    tagged = sessionize_gap(events.withColumn("page", page), gap_seconds)
    visits = tagged.where(F.col("page").isin(*steps)).select(*session, "log_time", "page").distinct()
    landings = summarize_sessions(tagged).select(*session, "domain")
    # Stored by one job, so that the sessions are found once for both.
    found = landings.unionByName(visits, allowMissingColumns=True).checkpoint()
    progress, reached = found.where("page IS NULL").select(*session, "domain"), None
    for step in steps:
        there = found.where(F.col("page") == step).select(*session, "log_time")
        if reached is not None:
            there = there.join(reached, session).where(F.col("log_time") >= F.col("_at"))
        reached = there.groupBy(session).agg(F.min("log_time").alias("_at")).checkpoint()
        progress = progress.unionByName(reached.select(*session, F.lit(1).alias(f"{step}_sessions")), allowMissingColumns=True)
    sessions = progress.groupBy(session).agg(F.max("domain").alias("domain"), *[F.max(f"{step}_sessions").alias(f"{step}_sessions") for step in steps])
    counts = sessions.groupBy("domain").agg(F.count(F.lit(1)).alias("sessions"), *[F.count(f"{step}_sessions").alias(f"{step}_sessions") for step in steps])
    return counts.withColumn("conversion", F.col(f"{steps[-1]}_sessions") / F.col("sessions"))


def segment_pageviews(events: DataFrame, labels: DataFrame, label: str = "premium") -> DataFrame:
    """Pageviews per url by cookies whose resolved label equals ``label``."""
    chosen = resolve_cookie_labels(labels).filter(F.col("cookie_label") == label).select("cookie")
    pv = events.filter(F.col("log_type") == "pageview")
    return pv.join(chosen, "cookie", "left_semi").groupBy("url").agg(F.count(F.lit(1)).alias("views"))


def busy_clients(lines: DataFrame, threshold: int = 5) -> DataFrame:
    """(hour, ip) pairs with more than ``threshold`` well-formed requests."""
    req = well_formed_requests(lines)
    return (
        req.groupBy(hour_of(F.col("log_time")).alias("hour"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
        .filter(F.col("requests") > threshold)
    )


def top_frequent(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested hosts; ties by host in code-point order."""
    counts = events.groupBy(url_host(F.col("url")).alias("host")).agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("host").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("host").asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def clean_cookie_labels(labels: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean labels, quarantined rows).

    Clean: one row per cookie with a non-null label: trimmed lower-case label,
    status 'conflict' (smallest label kept) when the cleaned labels differ, and
    whether the cookie has a valid event.  Quarantine: the null-label rows."""
    cleaned = labels.withColumn("_l", F.lower(F.trim(F.col("label"))))
    good = cleaned.filter(F.col("label").isNotNull())
    per = good.groupBy("cookie").agg(
        F.min("_l").alias("label"), F.count_distinct("_l").alias("_n")
    )
    seen = events.select("cookie").distinct().withColumn("seen", F.lit(True))
    clean = (
        per.join(seen, "cookie", "left")
        .select(
            "cookie",
            "label",
            F.when(F.col("_n") > 1, "conflict").otherwise("ok").alias("status"),
            F.coalesce(F.col("seen"), F.lit(False)).alias("seen"),
        )
    )
    quarantine = labels.filter(F.col("label").isNull())
    return clean, quarantine


def labelled_unseen(labels: DataFrame, events: DataFrame) -> DataFrame:
    """Label rows whose cookie never appears in a valid event, repeats and NULL labels kept."""
    return labels.join(events.select("cookie").distinct(), "cookie", "left_anti").select("cookie", "label")


def hourly_traffic_cube(events: DataFrame) -> DataFrame:
    """Events and distinct cookies over the cube of (day, host, log_type) with a grouping id."""
    base = events.select(
        F.to_date("log_time").alias("day"), url_host(F.col("url")).alias("host"), "log_type", "cookie"
    )
    return base.cube("day", "host", "log_type").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("cookie").alias("cookies"),
    ).select("day", "host", "log_type", "gid", "events", "cookies")


def distinct_cookies_sketch(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cookies per (day, host) with a HyperLogLog++ sketch."""
    return events.groupBy(F.to_date("log_time").alias("day"), url_host(F.col("url")).alias("host")).agg(
        F.approx_count_distinct("cookie", rsd).alias("cookies_approx")
    )


def visit_quarantine(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Permissive read: five typed columns for well-formed lines, the whole line in ``corrupt`` otherwise.

    Blank and '#' lines give nothing.  With ``strict`` the first bad line raises."""
    c = classify_lines(lines).filter(~F.col("outcome").isin("header", "blank"))
    ok = F.col("outcome").isin("other_type", *EVENT_TYPES)
    bad = F.raise_error(F.concat(F.lit("malformed visit line: "), F.col("line"))).cast("string") if strict else F.col("line")
    return c.select(
        F.when(ok, F.col("log_type")).alias("log_type"),
        F.when(ok, F.col("log_time")).alias("log_time"),
        F.when(ok, F.col("cookie")).alias("cookie"),
        F.when(ok, F.col("ip")).alias("ip"),
        F.when(ok, F.col("url")).alias("url"),
        F.when(~ok, bad).alias("corrupt"),
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines with a route: 'pageview', 'click' or 'other'."""
    req = well_formed_requests(lines)
    route = F.when(F.col("log_type").isin(*EVENT_TYPES), F.col("log_type")).otherwise("other")
    return req.select(route.alias("route"), "log_type", "log_server_time", "cookie", "ip", "url")


def hot_key_layout(events: DataFrame, key: str = "cookie", share: float = 0.01, other: str = "__other__") -> DataFrame:
    """Add ``layout_key``: the key itself when it holds at least ``share`` of rows, else ``other``.

    The hot-key list is found with one aggregate; it has at most 1/share entries,
    so broadcasting it is bounded by construction."""
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = events.agg(F.count(F.lit(1))).scalar()
    hot = counts.filter(F.col("_n") >= total * F.lit(share)).select(F.col(key).alias("_hot"))
    joined = events.join(F.broadcast(hot), events[key] == hot["_hot"], "left")
    return joined.withColumn("layout_key", F.coalesce(F.col("_hot"), F.lit(other))).drop("_hot")


# ------------------------------------------------------------ query wrappers


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_log")


def run_session_etl(spark: SparkSession, base: str) -> DataFrame:
    out = output_dir(spark, "clickstream")
    return session_etl(spark, _lines(spark, base), read_table(spark, base, "cookie_labels"), out)


def run_parse_visits(spark: SparkSession, base: str) -> DataFrame:
    return parse_visits(_lines(spark, base))


def run_sessionize_gap(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    tagged = sessionize_gap(parse_visits(_lines(spark, base)), gap_seconds)
    return tagged.select("cookie", "log_time", "log_type", "url", "ip", "session_start", "session_no")


def run_sessionize_marker(spark: SparkSession, base: str) -> DataFrame:
    return sessionize_marker(parse_visits(_lines(spark, base)))


def run_domain_scores(spark: SparkSession, base: str) -> DataFrame:
    sessions = build_sessions(parse_visits(_lines(spark, base)), read_table(spark, base, "cookie_labels"))
    return domain_scores(sessions)


def run_visit_funnel(spark: SparkSession, base: str) -> DataFrame:
    return visit_funnel(parse_visits(_lines(spark, base)))


def run_segment_pageviews(spark: SparkSession, base: str, label: str = "premium") -> DataFrame:
    return segment_pageviews(parse_visits(_lines(spark, base)), read_table(spark, base, "cookie_labels"), label)


def run_busy_clients(spark: SparkSession, base: str) -> DataFrame:
    return busy_clients(_lines(spark, base))


def run_top_frequent(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_frequent(parse_visits(_lines(spark, base)), k)


def run_cookie_label_clean(spark: SparkSession, base: str) -> DataFrame:
    clean, quarantine = clean_cookie_labels(read_table(spark, base, "cookie_labels"), parse_visits(_lines(spark, base)))
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "clickstream", "label_quarantine"))
    return clean


def run_hourly_traffic_cube(spark: SparkSession, base: str) -> DataFrame:
    return hourly_traffic_cube(parse_visits(_lines(spark, base)))


def run_parse_metrics(spark: SparkSession, base: str) -> DataFrame:
    return parse_metrics(_lines(spark, base))


def run_labelled_unseen(spark: SparkSession, base: str) -> DataFrame:
    return labelled_unseen(read_table(spark, base, "cookie_labels"), parse_visits(_lines(spark, base)))


def run_distinct_sketch(spark: SparkSession, base: str) -> DataFrame:
    return distinct_cookies_sketch(parse_visits(_lines(spark, base)))


def run_visit_quarantine(spark: SparkSession, base: str) -> DataFrame:
    out = visit_quarantine(_lines(spark, base))
    out.filter(F.col("corrupt").isNotNull()).select("corrupt").write.mode("overwrite").text(
        output_dir(spark, "clickstream", "corrupt_lines")
    )
    return out
