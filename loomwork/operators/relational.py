"""Relational operators and built-in functions as queries over the order, part,
customer, nation, event, document, page and embedding tables.

Most are one built-in DataFrame call; the value of each query is the exact
semantics it pins down (null handling, ties, duplicates) and its reference SQL
in ``relational_sql``.  Where a built-in would gather a whole group in one task
(exact percentiles of a continuous column, global ranks) the query uses a
range-partitioned rank instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from loomwork.functions.columns import url_host
from loomwork.functions.ranking import global_row_number, with_neighbours
from loomwork.session import work_dir
from loomwork.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- projections and filters


def run_project(spark: SparkSession, base: str) -> DataFrame:
    """Select, compute, alias, add a literal, rename and drop columns."""
    li = _t(spark, base, "lineitem")
    return (
        li.select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax")
        .withColumn("revenue", F.col("l_extendedprice") * (1 - F.col("l_discount")))
        .withColumn("source", F.lit("lineitem"))
        .withColumnRenamed("l_orderkey", "order_key")
        .drop("l_tax")
    )


def run_compare(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each comparison operator over lineitem, including the null-safe one."""
    li = _t(spark, base, "lineitem")
    q = F.col("l_quantity")
    return li.agg(
        F.count_if(q == 10).alias("eq"), F.count_if(q != 10).alias("ne"), F.count_if(q < 10).alias("lt"),
        F.count_if(q <= 10).alias("le"), F.count_if(q > 10).alias("gt"), F.count_if(q >= 10).alias("ge"),
        F.count_if(F.col("l_discount").eqNullSafe(F.lit(None))).alias("null_safe_null"),
    )


def run_predicates(spark: SparkSession, base: str) -> DataFrame:
    """AND, OR, NOT, IN, BETWEEN and IS NOT NULL on orders."""
    o = _t(spark, base, "orders")
    cond = (
        (F.col("o_orderstatus").isin("F", "O") & F.col("o_totalprice").between(1000, 100000))
        | ~F.col("o_orderpriority").startswith("1")
    ) & F.col("o_orderdate").isNotNull()
    return o.filter(cond).select("o_orderkey", "o_orderstatus", "o_totalprice", "o_orderpriority")


def run_pattern_filter(spark: SparkSession, base: str) -> DataFrame:
    """LIKE and RLIKE on part names."""
    p = _t(spark, base, "part")
    return p.filter(F.col("p_name").like("%green%") | F.col("p_type").rlike("^(STANDARD|SMALL) ")).select(
        "p_partkey", "p_name", "p_type"
    )


def run_key_range(spark: SparkSession, base: str, lo: int = 100, hi: int = 2000) -> DataFrame:
    """Orders with keys in [lo, hi]; the range reaches the scan as pushed filters."""
    return _t(spark, base, "orders").filter(F.col("o_orderkey").between(lo, hi)).select("o_orderkey", "o_custkey")


def run_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Latest dated order of every customer by (date, key): one value per key, on an explicit order."""
    o = _t(spark, base, "orders")
    dated = F.when(F.col("o_orderdate").isNotNull(), F.struct("o_orderdate", "o_orderkey"))
    return o.groupBy("o_custkey").agg(
        F.max_by("o_orderkey", dated).alias("latest_order"),
        F.count(F.lit(1)).alias("orders"),
    )


def run_case_when(spark: SparkSession, base: str) -> DataFrame:
    """Searched and simple CASE: price band and priority class of each order."""
    o = _t(spark, base, "orders")
    band = F.when(F.col("o_totalprice") < 50000, "low").when(F.col("o_totalprice") < 200000, "mid").otherwise("high")
    cls = F.when(F.col("o_orderpriority") == "1-URGENT", "urgent").when(F.col("o_orderpriority") == "2-HIGH", "high").otherwise("normal")
    return o.select("o_orderkey", band.alias("band"), cls.alias("class"))


def run_cast_types(spark: SparkSession, base: str) -> DataFrame:
    """Casts among scalar types; text that does not parse becomes NULL through try_cast."""
    o = _t(spark, base, "orders")
    return o.select(
        "o_orderkey",
        F.col("o_totalprice").cast("decimal(12,2)").alias("price_dec"),
        F.col("o_totalprice").cast("int").alias("price_int"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("o_orderkey").cast("string").alias("key_text"),
        F.col("o_orderpriority").try_cast("int").alias("priority_as_int"),
        F.substring("o_orderpriority", 1, 1).try_cast("tinyint").alias("priority_digit"),
        (F.col("o_orderstatus") == "F").cast("boolean").alias("finished"),
    )


def run_nested_access(spark: SparkSession, base: str) -> DataFrame:
    """First array element (0-based ``get``), a missing index (NULL), a map's value by key, a missing key (NULL) and a struct's field."""
    e = _t(spark, base, "embeddings").withColumns({
        "by_name": F.create_map(F.lit("label"), F.col("label").cast("int")), "record": F.struct("vec_id", "label")})
    return e.select(
        "vec_id", F.get(F.col("embedding"), 0).alias("first"), F.get(F.col("embedding"), 100000).alias("missing"),
        F.size("embedding").alias("dims"), F.try_element_at("by_name", F.lit("label")).alias("by_key"),
        F.try_element_at("by_name", F.lit("none")).alias("missing_key"), F.col("record.label").alias("field"),
    )


def run_subquery_cte(spark: SparkSession, base: str) -> DataFrame:
    """A WITH query and a FROM-subquery: customers whose order total is above the average total."""
    _t(spark, base, "orders").createOrReplaceTempView("loomwork_orders")
    return spark.sql(
        """
        WITH totals AS (SELECT o_custkey, sum(o_totalprice) AS total FROM loomwork_orders GROUP BY o_custkey)
        SELECT o_custkey, total FROM (SELECT * FROM totals) t
        WHERE total > (SELECT avg(total) FROM totals)
        """
    )


def run_sample_fraction(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Bernoulli sample of orders (same seed and input give the same sample)."""
    return _t(spark, base, "orders").sample(withReplacement=False, fraction=fraction, seed=seed)


def run_sample_n(spark: SparkSession, base: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Exactly min(n, count) orders chosen by a seeded hash of the key."""
    o = _t(spark, base, "orders")
    return o.orderBy(F.md5(F.concat_ws("|", F.lit(seed), F.col("o_orderkey"))), "o_orderkey").limit(n)


def run_sample_bucket(spark: SparkSession, base: str, x: int = 1, y: int = 8) -> DataFrame:
    """Orders in bucket x of y (counted from 1) of an MD5-derived key hash."""
    o = _t(spark, base, "orders")
    h = F.conv(F.substring(F.md5(F.col("o_orderkey").cast("string")), 1, 8), 16, 10).cast("long")
    return o.filter(F.pmod(h, F.lit(y)) == x - 1).select("o_orderkey", "o_custkey")


def run_repartition_by(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Range layout of orders by price: every partition's price range, in partition order."""
    o = _t(spark, base, "orders").repartitionByRange(n, "o_totalprice")
    return o.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("o_totalprice").alias("lo"), F.max("o_totalprice").alias("hi")
    )


def run_partition_by_host(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Pages hash-partitioned by URL host: one row per (partition, host); each host lands in one partition."""
    p = _t(spark, base, "pages")
    laid = p.repartition(n, url_host(F.col("url")))
    return laid.groupBy(F.spark_partition_id().alias("part"), url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("pages")
    )


def run_partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and quantity sum of every partition of lineitem."""
    li = _t(spark, base, "lineitem")
    return li.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("l_quantity").alias("quantity")
    )


# ---------------------------------------------------------------- joins


def run_join_inner(spark: SparkSession, base: str) -> DataFrame:
    """Orders with their customer (inner equi-join on the customer key)."""
    o, c = _t(spark, base, "orders"), _t(spark, base, "customer")
    return o.join(c, o["o_custkey"] == c["c_custkey"]).select("o_orderkey", "c_custkey", "c_name", "o_totalprice")


def run_join_outer(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of customers and orders; unmatched sides are NULL."""
    o, c = _t(spark, base, "orders"), _t(spark, base, "customer")
    return c.join(o, c["c_custkey"] == o["o_custkey"], "full").select("c_custkey", "c_name", "o_orderkey", "o_custkey")


def run_join_semi(spark: SparkSession, base: str) -> DataFrame:
    """Customers with at least one order."""
    c, o = _t(spark, base, "customer"), _t(spark, base, "orders")
    return c.join(o, c["c_custkey"] == o["o_custkey"], "left_semi").select("c_custkey", "c_name")


def run_join_anti(spark: SparkSession, base: str) -> DataFrame:
    """Customers without orders."""
    c, o = _t(spark, base, "customer"), _t(spark, base, "orders")
    return c.join(o, c["c_custkey"] == o["o_custkey"], "left_anti").select("c_custkey", "c_name")


def run_join_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each side kept whole as a struct; an unmatched side is a NULL struct."""
    c = _t(spark, base, "customer").select(F.struct("*").alias("customer"), F.col("c_custkey").alias("_k"))
    o = _t(spark, base, "orders").select(F.struct("*").alias("order"), F.col("o_custkey").alias("_k2"))
    return c.join(o, c["_k"] == o["_k2"], "left").select("customer", "order")


def run_join_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Lineitems with their supplier's nation name: adaptive execution broadcasts the sides that it measures to be
    small; a missing nation gives 'unknown'."""
    li, s = _t(spark, base, "lineitem"), _t(spark, base, "supplier")
    n = _t(spark, base, "nation")
    j = li.join(s, li["l_suppkey"] == s["s_suppkey"], "left").join(n, F.col("s_nationkey") == n["n_nationkey"], "left")
    return j.select("l_orderkey", "l_linenumber", F.coalesce("n_name", F.lit("unknown")).alias("nation"))


def run_join_bucketed(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Orders and lineitems stored co-bucketed on the order key and joined without a shuffle."""
    import uuid

    from loomwork.session import fresh_dir

    tag = uuid.uuid4().hex[:8]
    for name, df, key in (("orders", _t(spark, base, "orders"), "o_orderkey"), ("lineitem", _t(spark, base, "lineitem"), "l_orderkey")):
        (
            df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
            .option("path", fresh_dir(spark, "warehouse", f"{name}_bucketed")).saveAsTable(f"{name}_b_{tag}")
        )
    o, li = spark.table(f"orders_b_{tag}"), spark.table(f"lineitem_b_{tag}")
    return o.join(li, o["o_orderkey"] == li["l_orderkey"]).select("o_orderkey", "l_linenumber", "o_totalprice", "l_quantity")


def run_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per customer key, its sorted order keys and its names (NULL names not listed); an absent side is empty."""
    o = _t(spark, base, "orders").groupBy(F.col("o_custkey").alias("key")).agg(F.array_sort(F.collect_list("o_orderkey")).alias("orders"))
    c = _t(spark, base, "customer").groupBy(F.col("c_custkey").alias("key")).agg(F.collect_list("c_name").alias("names"))
    j = o.join(c, "key", "full")
    return j.select(
        "key", F.coalesce("orders", F.array().cast("array<bigint>")).alias("orders"),
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
    )


def run_zip_rows(spark: SparkSession, base: str) -> DataFrame:
    """The i-th customer by key paired with the i-th supplier by key."""
    c = global_row_number(_t(spark, base, "customer").select("c_custkey", "c_name"), [F.col("c_custkey")], "i")
    s = global_row_number(_t(spark, base, "supplier").select("s_suppkey", "s_name"), [F.col("s_suppkey")], "i")
    return c.join(s, "i").select("i", "c_custkey", "c_name", "s_suppkey", "s_name")


# ---------------------------------------------------------------- aggregates


def run_agg_global(spark: SparkSession, base: str) -> DataFrame:
    """Row count, quantity sum, mean price and discount range over all lineitems."""
    li = _t(spark, base, "lineitem")
    return li.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("l_quantity").alias("quantity"), F.avg("l_extendedprice").alias("mean_price"),
        F.min("l_discount").alias("min_discount"), F.max("l_discount").alias("max_discount"),
    )


def run_agg_grouped(spark: SparkSession, base: str) -> DataFrame:
    """Per (return flag, line status): counts, sums, means and the price spread."""
    li = _t(spark, base, "lineitem")
    return li.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("l_quantity").alias("quantity"),
        F.avg("l_discount").alias("mean_discount"),
        (F.max("l_extendedprice") - F.min("l_extendedprice")).alias("price_spread"),
    )


def run_agg_having(spark: SparkSession, base: str, min_orders: int = 15) -> DataFrame:
    """Customers with at least ``min_orders`` orders (a filter on an aggregate)."""
    o = _t(spark, base, "orders")
    return o.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)


def run_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (user, type) pairs of events and, per type, the exact number of distinct (non-NULL) users."""
    e = _t(spark, base, "events").select("user_id", "event_type").distinct()
    return e.groupBy("event_type").agg(F.count("user_id").alias("users"))


def run_count_by_value(spark: SparkSession, base: str) -> DataFrame:
    """Number of events of each type."""
    return _t(spark, base, "events").groupBy("event_type").count()


def run_collect_values(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: sorted order statuses as a list and as a set."""
    o = _t(spark, base, "orders")
    return o.groupBy("o_custkey").agg(
        F.array_sort(F.collect_list("o_orderstatus")).alias("statuses"),
        F.array_sort(F.collect_set("o_orderstatus")).alias("distinct_statuses"),
    )


def run_first_last(spark: SparkSession, base: str) -> DataFrame:
    """First and last event type of every user by (time, id); events without a time are skipped."""
    e = _t(spark, base, "events").filter(F.col("ts").isNotNull())
    order = F.struct("ts", "event_id")
    return e.groupBy("user_id").agg(F.min_by("event_type", order).alias("first"), F.max_by("event_type", order).alias("last"))


def run_moments(spark: SparkSession, base: str) -> DataFrame:
    """Sample and population spread, skewness and excess kurtosis of quantities per return flag."""
    li = _t(spark, base, "lineitem")
    q = F.col("l_quantity")
    return li.groupBy("l_returnflag").agg(
        F.stddev(q).alias("std"), F.variance(q).alias("var"), F.stddev_pop(q).alias("std_pop"),
        F.skewness(q).alias("skew"), F.kurtosis(q).alias("kurt"),
    )


def run_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation and covariances of quantity and price per line status, over complete pairs."""
    li = _t(spark, base, "lineitem")
    pair = F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull()
    x, y = F.when(pair, F.col("l_quantity")), F.when(pair, F.col("l_extendedprice"))
    return li.groupBy("l_linestatus").agg(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("corr"),
        F.covar_pop(x, y).alias("covar_pop"), F.covar_samp(x, y).alias("covar_samp"),
    )


def exact_percentiles(df: DataFrame, col: str, ps: list[float]) -> DataFrame:
    """Linear-interpolated percentiles from a range-partitioned global rank (no single-task sort)."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    ranked = global_row_number(vals, [F.col("v")], "r")
    n = vals.agg(F.count(F.lit(1))).scalar()
    rows = []
    for p in ps:
        pos = (n - 1) * F.lit(p)
        rows.append(F.struct(F.lit(p).alias("p"), (F.floor(pos) + 1).alias("lo_r"), (F.ceil(pos) + 1).alias("hi_r"),
                             (pos - F.floor(pos)).alias("frac")))
    targets = vals.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    lo = ranked.join(F.broadcast(targets), ranked["r"] == targets["lo_r"]).select("p", "frac", F.col("v").alias("lo_v"))
    hi = ranked.join(F.broadcast(targets), ranked["r"] == targets["hi_r"]).select("p", F.col("v").alias("hi_v"))
    return lo.join(hi, "p").select("p", (F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))).alias("value"))


def run_percentile_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated percentiles of order prices from a range-partitioned rank."""
    return exact_percentiles(_t(spark, base, "orders"), "o_totalprice", [0.1, 0.25, 0.5, 0.75, 0.9])


def run_percentile_sketch(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price quartiles per order status from the mergeable percentile sketch."""
    o = _t(spark, base, "orders")
    return o.groupBy("o_orderstatus").agg(F.percentile_approx("o_totalprice", [0.25, 0.5, 0.75], 10000).alias("quartiles"))


def run_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Order counts per status with the listed priorities as columns (NULL where none)."""
    o = _t(spark, base, "orders")
    prios = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
    return o.groupBy("o_orderstatus").pivot("o_orderpriority", prios).count()


def run_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Quantity sums for the return flag, the line status and the grand total, with a grouping id."""
    li = _t(spark, base, "lineitem")
    return li.groupingSets([["l_returnflag"], ["l_linestatus"], []], "l_returnflag", "l_linestatus").agg(
        F.grouping_id().alias("gid"), F.sum("l_quantity").alias("quantity")
    )


def run_cube(spark: SparkSession, base: str) -> DataFrame:
    """Quantity sums over the cube of return flag and line status; grouping flags tell totals from NULLs."""
    li = _t(spark, base, "lineitem")
    return li.cube("l_returnflag", "l_linestatus").agg(
        F.grouping("l_returnflag").alias("g_flag"), F.grouping("l_linestatus").alias("g_status"),
        F.sum("l_quantity").alias("quantity"),
    )


def run_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Line counts over the rollup of return flag and line status."""
    li = _t(spark, base, "lineitem")
    return li.rollup("l_returnflag", "l_linestatus").agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"))


def run_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Counters gathered while a job runs (``observe``): events by type, with the counters of the same pass beside them."""
    from pyspark.sql import Observation

    e = _t(spark, base, "events")
    work_dir(spark)
    seen = Observation("event_counters")
    observed = e.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_type") == "error").alias("errors"))
    counts = observed.groupBy("event_type").agg(F.count(F.lit(1)).alias("events")).checkpoint()
    counters = seen.get
    return counts.select("event_type", "events", *[F.lit(counters[name]).cast("long").alias(name) for name in ("rows", "errors")])


# ---------------------------------------------------------------- windows, sorts, sets


def run_lag_lead(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next event type of every event of a user."""
    e = _t(spark, base, "events").select("event_id", "user_id", "ts", "event_type")
    return with_neighbours(e, "user_id", ["ts", "event_id"], "event_type", "prev_type", "next_type").drop("event_type")


def run_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Row number, rank and dense rank of each customer's orders by price."""
    o = _t(spark, base, "orders")
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc())
    return o.select("o_orderkey", "o_custkey", "o_totalprice", F.row_number().over(w).alias("row_number"),
                    F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"))


def run_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative distribution, percent rank and quartile of customer balances per nation."""
    c = _t(spark, base, "customer").select("c_custkey", "c_nationkey", "c_acctbal")
    return distribution(c, "c_nationkey", "c_acctbal", "c_custkey").select("c_custkey", "c_nationkey", "cume_dist", "percent_rank", "quartile")


def distribution(df: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """``df`` with cume_dist, percent_rank and quartile of ``value`` in its group; ``key`` breaks ties of the quartile.

    A few large groups would each be one task of a window.  Here one rank over all rows, in
    order of group and value, is set off against where the group and the equal values begin."""
    ranked = global_row_number(df, [F.col(group), F.col(value), F.col(key)], "_r")
    groups = ranked.groupBy(F.col(group).alias("_g")).agg(F.min("_r").alias("_from"), F.count(F.lit(1)).alias("_n"))
    ties = ranked.groupBy(F.col(group).alias("_tg"), F.col(value).alias("_tv")).agg(F.min("_r").alias("_lo"), F.max("_r").alias("_hi"))
    j = ranked.join(groups, F.col(group).eqNullSafe(F.col("_g"))).join(
        ties, F.col(group).eqNullSafe(F.col("_tg")) & F.col(value).eqNullSafe(F.col("_tv")))
    at, n = F.col("_r") - F.col("_from"), F.col("_n")
    # The first n % 4 quartiles have one row more than the others.
    small, extra = F.floor(n / 4), n % 4
    in_large = at < extra * (small + 1)
    quartile = F.when(in_large, F.floor(at / (small + 1))).otherwise(extra + F.floor((at - extra * (small + 1)) / F.greatest(small, F.lit(1))))
    return j.select(
        *df.columns, ((F.col("_hi") - F.col("_from") + 1) / n).alias("cume_dist"),
        F.when(n > 1, (F.col("_lo") - F.col("_from")) / (n - 1)).otherwise(0.0).alias("percent_rank"), (quartile + 1).cast("int").alias("quartile"))


def run_sort_global(spark: SparkSession, base: str) -> DataFrame:
    """All orders in descending price order (ties by key)."""
    return _t(spark, base, "orders").orderBy(F.col("o_totalprice").desc(), "o_orderkey").select("o_orderkey", "o_totalprice")


def run_sort_local(spark: SparkSession, base: str) -> DataFrame:
    """Orders sorted inside each partition only (no global order, no shuffle)."""
    o = _t(spark, base, "orders").sortWithinPartitions("o_custkey", "o_orderkey")
    return o.select(F.spark_partition_id().alias("part"), "o_custkey", "o_orderkey")


def run_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most expensive orders (planned as a per-partition heap, then one merge)."""
    return _t(spark, base, "orders").orderBy(F.col("o_totalprice").desc(), "o_orderkey").limit(k).select("o_orderkey", "o_totalprice")


def run_union_all(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of two order selections (duplicates kept)."""
    o = _t(spark, base, "orders").select("o_orderkey", "o_orderstatus")
    return o.filter(F.col("o_orderstatus") == "F").unionByName(o.filter(F.col("o_orderstatus") != "O"))


def run_union_renamed(spark: SparkSession, base: str) -> DataFrame:
    """Customers and suppliers unioned after renaming to shared names."""
    c = _t(spark, base, "customer").withColumnsRenamed({"c_custkey": "key", "c_name": "name", "c_nationkey": "nation"})
    s = _t(spark, base, "supplier").withColumnsRenamed({"s_suppkey": "key", "s_name": "name", "s_nationkey": "nation"})
    return c.select("key", "name", "nation").unionByName(s.select("key", "name", "nation"))


def run_intersect(spark: SparkSession, base: str) -> DataFrame:
    """Distinct nation keys that have both customers and suppliers."""
    c = _t(spark, base, "customer").select(F.col("c_nationkey").alias("nation"))
    s = _t(spark, base, "supplier").select(F.col("s_nationkey").alias("nation"))
    return c.intersect(s)


def subtract_all_matches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (NULLs equal), duplicates of the rest kept."""
    cond = None
    for c in a.columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b.distinct(), cond, "left_anti")


def run_subtract(spark: SparkSession, base: str) -> DataFrame:
    """(customer, status) rows of orders minus every row found among finished orders, duplicates kept."""
    o = _t(spark, base, "orders").select("o_custkey", "o_orderstatus")
    return subtract_all_matches(o, o.filter(F.col("o_orderstatus") == "F"))


# ---------------------------------------------------------------- scalar functions


def run_string_build(spark: SparkSession, base: str) -> DataFrame:
    """Concatenation, formatting, padding and repetition of customer fields."""
    c = _t(spark, base, "customer")
    return c.select(
        "c_custkey",
        F.concat("c_name", F.lit("/"), "c_mktsegment").alias("concat"),
        F.concat_ws("-", "c_mktsegment", F.col("c_nationkey").cast("string")).alias("concat_ws"),
        F.format_string("%s has %.2f", "c_name", "c_acctbal").alias("format_string"),
        F.format_number("c_acctbal", 2).alias("format_number"),
        F.lpad(F.col("c_nationkey").cast("string"), 4, "0").alias("lpad"),
        F.rpad("c_mktsegment", 12, ".").alias("rpad"),
        F.repeat(F.lit("ab"), 3).alias("repeat"),
        F.printf(F.lit("%05d"), "c_custkey").alias("printf"),
        F.concat(F.lit("["), F.expr("space(2)"), F.lit("]")).alias("space"),
        F.elt(F.lit(2), "c_name", "c_mktsegment").alias("elt"),
    )


def run_string_edit(spark: SparkSession, base: str) -> DataFrame:
    """Case changes, trimming, reversing, substrings and character translation of part fields."""
    p = _t(spark, base, "part")
    return p.select(
        "p_partkey", F.initcap("p_name").alias("initcap"), F.lower("p_type").alias("lower"), F.upper("p_brand").alias("upper"),
        F.trim(F.concat(F.lit("  "), F.col("p_brand"), F.lit("  "))).alias("trim"),
        F.ltrim(F.concat(F.lit("  "), F.col("p_brand"), F.lit("  "))).alias("ltrim"),
        F.rtrim(F.concat(F.lit("  "), F.col("p_brand"), F.lit("  "))).alias("rtrim"), F.reverse("p_brand").alias("reverse"),
        F.substring("p_name", 1, 5).alias("substr"), F.substring_index("p_type", " ", 2).alias("substring_index"),
        F.translate("p_brand", "#", "_").alias("translate"),
    )


def run_string_search(spark: SparkSession, base: str) -> DataFrame:
    """Length and positions of substrings in part names, and a position in a comma list."""
    p = _t(spark, base, "part")
    return p.select(
        "p_partkey", F.length("p_name").alias("length"), F.instr("p_name", "a").alias("instr"),
        F.locate("e", "p_name").alias("locate"),
        F.expr("find_in_set('BRASS', replace(p_type, ' ', ','))").alias("find_in_set"),
    )


def run_string_regex(spark: SparkSession, base: str) -> DataFrame:
    """Regex extraction, replacement and splitting on document texts, and the words of their first sentence."""
    d = _t(spark, base, "documents")
    return d.select(
        "doc_id",
        F.regexp_extract("text", r"(\w+)", 1).alias("first_word"),
        F.regexp_replace("source", r"[aeiou]", "*").alias("masked_source"),
        F.size(F.split("text", r"\s+")).alias("pieces"),
        F.get(F.sentences("text"), 0).alias("first_sentence"),
    )


def run_string_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    """Edit distance to a brand and the soundex code of part names."""
    p = _t(spark, base, "part")
    return p.select("p_partkey", F.levenshtein("p_brand", F.lit("Brand#13")).alias("distance"), F.soundex("p_name").alias("soundex"))


def run_string_codec(spark: SparkSession, base: str) -> DataFrame:
    """Character codes, base64 round trip and UTF-8 bytes of customer fields."""
    c = _t(spark, base, "customer")
    return c.select(
        "c_custkey", F.ascii("c_name").alias("ascii"), F.base64(F.col("c_name").cast("binary")).alias("base64"),
        F.unbase64(F.base64(F.col("c_name").cast("binary"))).cast("string").alias("round_trip"),
        F.hex(F.encode("c_mktsegment", "UTF-8")).alias("utf8_hex"), F.decode(F.encode("c_name", "UTF-16"), "UTF-16").alias("decoded"),
    )


def run_url_parts(spark: SparkSession, base: str) -> DataFrame:
    """Host (regex, tolerant of spaces), query text, its parameter ``page`` and the percent-decoded path of each page URL."""
    p = _t(spark, base, "pages")
    return p.select(
        "page_id", url_host(F.col("url")).alias("host"),
        F.regexp_extract("url", r"\?([^#]*)", 1).alias("query"), F.try_parse_url("url", F.lit("QUERY"), F.lit("page")).alias("page"),
        F.try_url_decode(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)).alias("path"),
    )


def run_xpath_extract(spark: SparkSession, base: str) -> DataFrame:
    """XPath over a small XML rendering of each order."""
    o = _t(spark, base, "orders")
    xml = F.format_string("<order><key>%d</key><price>%.2f</price><status>%s</status></order>", "o_orderkey", "o_totalprice", "o_orderstatus")
    x = o.select("o_orderkey", xml.alias("xml"))
    return x.select(
        "o_orderkey", F.expr("xpath_long(xml, '/order/key')").alias("key"),
        F.expr("xpath_double(xml, '/order/price')").alias("price"),
        F.expr("xpath_string(xml, '/order/status')").alias("status"),
        F.expr("xpath_boolean(xml, '/order/price > 100000')").alias("big"),
        F.expr("xpath(xml, '/order/*/text()')").alias("texts"), F.expr("xpath_number(xml, 'count(/order/*)')").alias("fields"),
        F.expr("xpath_int(xml, '/order/key')").alias("key_int"), F.expr("xpath_short(xml, 'string-length(/order/status)')").alias("status_length"),
        F.expr("xpath_float(xml, '/order/price')").alias("price_float"),
    )


def run_date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts of event times."""
    e = _t(spark, base, "events")
    return e.select(
        "event_id", F.year("ts").alias("year"), F.quarter("ts").alias("quarter"), F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"), F.dayofyear("ts").alias("dayofyear"), F.weekofyear("ts").alias("week"),
        F.hour("ts").alias("hour"), F.minute("ts").alias("minute"), F.second("ts").alias("second"),
    )


def run_date_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Month and day arithmetic, differences, month ends, next weekday and truncation of order dates."""
    o = _t(spark, base, "orders")
    d = F.to_date("o_orderdate")
    return o.select(
        "o_orderkey", F.add_months(d, 1).alias("add_months"), F.date_add(d, 10).alias("date_add"),
        F.date_sub(d, 10).alias("date_sub"), F.datediff(F.lit("1999-01-01").cast("date"), d).alias("datediff"),
        F.last_day(d).alias("last_day"), F.next_day(d, "Mon").alias("next_monday"), F.trunc(d, "month").alias("month_start"),
        F.months_between(F.lit("1999-01-01").cast("date"), d).alias("months_between"),
    )


def run_date_convert(spark: SparkSession, base: str) -> DataFrame:
    """Formatting, date extraction, Unix time and zone shifts of event times, which are taken as UTC whatever the session's zone."""
    e = _t(spark, base, "events").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    text, epoch = F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return e.select(
        "event_id", F.date_format("ts", "yyyy-MM-dd HH:mm").alias("formatted"), F.to_date("ts").alias("date"),
        F.timestamp_diff("MICROSECOND", epoch, "ts").alias("micros"), F.from_unixtime(F.unix_timestamp(text)).alias("through_unix_time"),
        F.from_utc_timestamp(F.col("ts").cast("timestamp"), "Asia/Shanghai").cast("timestamp_ntz").alias("shanghai"),
        F.to_utc_timestamp(F.col("ts").cast("timestamp"), "Asia/Shanghai").cast("timestamp_ntz").alias("from_shanghai"),
    )


def run_time_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Events per hour-long window sliding by 30 minutes, from midnight UTC; events without a time are in none."""
    e = _t(spark, base, "events").withColumn("t", F.col("ts").cast("timestamp_ntz"))
    return e.groupBy(F.window("t", "1 hour", "30 minutes")).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
    )


def run_math_basic(spark: SparkSession, base: str) -> DataFrame:
    """Arithmetic, division by zero as NULL, modulo, sign, greatest, least and factorial on lineitems."""
    li = _t(spark, base, "lineitem")
    q, p = F.col("l_quantity"), F.col("l_extendedprice")
    return li.select(
        "l_orderkey", "l_linenumber", (p / q).alias("unit_price"), F.try_divide(p, q - q).alias("by_zero"),
        (F.col("l_linenumber") % 3).alias("mod"), F.pmod(-F.col("l_linenumber"), F.lit(3)).alias("pmod"),
        F.abs(-q).alias("abs"), F.signum(q - 25).alias("sign"), F.greatest(q, F.lit(25.0)).alias("greatest"),
        F.least(q, F.lit(25.0)).alias("least"), F.factorial(F.col("l_linenumber")).alias("factorial"),
    )


def run_math_round(spark: SparkSession, base: str) -> DataFrame:
    """Rounding modes of unit prices."""
    li = _t(spark, base, "lineitem")
    p = F.col("l_extendedprice") / 7
    return li.select("l_orderkey", "l_linenumber", F.round(p, 2).alias("round"), F.bround(p, 2).alias("bround"),
                     F.rint(p).alias("rint"), F.ceil(p).alias("ceil"), F.floor(p).alias("floor"))


def run_math_exp_log(spark: SparkSession, base: str) -> DataFrame:
    """Exponentials, logarithms, powers and roots of quantities."""
    li = _t(spark, base, "lineitem")
    q = F.col("l_quantity")
    return li.select(
        "l_orderkey", "l_linenumber", F.exp(q / 50).alias("exp"), F.expm1(q / 50).alias("expm1"), F.log(q).alias("ln"),
        F.log(2.0, q).alias("log2_via_base"), F.log2(q).alias("log2"), F.log10(q).alias("log10"), F.log1p(q).alias("log1p"),
        F.pow(q, 0.5).alias("pow"), F.sqrt(q).alias("sqrt"), F.cbrt(q).alias("cbrt"), F.hypot(q, q).alias("hypot"),
    )


def run_math_trig(spark: SparkSession, base: str) -> DataFrame:
    """Trigonometric and hyperbolic functions of discounts, and angle conversions."""
    li = _t(spark, base, "lineitem")
    r = F.col("l_discount")
    return li.select(
        "l_orderkey", "l_linenumber", F.sin(r).alias("sin"), F.cos(r).alias("cos"), F.tan(r).alias("tan"),
        F.asin(r).alias("asin"), F.acos(r).alias("acos"), F.atan(r).alias("atan"), F.atan2(r, F.lit(1.0)).alias("atan2"),
        F.sinh(r).alias("sinh"), F.cosh(r).alias("cosh"), F.tanh(r).alias("tanh"), F.degrees(r).alias("degrees"),
        F.radians(r).alias("radians"), (F.lit(2.0) * F.pi()).alias("two_pi"),
    )


def run_bits_and_bases(spark: SparkSession, base: str) -> DataFrame:
    """Bitwise operators, shifts and base conversions of order keys."""
    o = _t(spark, base, "orders")
    k = F.col("o_orderkey")
    return o.select(
        "o_orderkey", k.bitwiseAND(255).alias("and"), k.bitwiseOR(1).alias("or"), k.bitwiseXOR(7).alias("xor"),
        F.bitwise_not(k).alias("not"), F.shiftleft(k, 2).alias("shl"), F.shiftright(k, 2).alias("shr"),
        F.shiftrightunsigned(-k, 60).alias("ushr"), F.bin(k).alias("bin"), F.hex(k).alias("hex"),
        F.conv(F.col("o_orderkey").cast("string"), 10, 36).alias("base36"),
    )


def run_null_handling(spark: SparkSession, base: str) -> DataFrame:
    """coalesce, ifnull, nvl2, nullif, nanvl and isnull on a column with NULLs."""
    li = _t(spark, base, "lineitem")
    maybe = F.when(F.col("l_linenumber") > 3, F.col("l_discount"))
    return li.select(
        "l_orderkey", "l_linenumber", F.coalesce(maybe, F.lit(0.0)).alias("coalesce"),
        F.ifnull(maybe, F.lit(-1.0)).alias("ifnull"), F.nvl2(maybe, F.lit("set"), F.lit("unset")).alias("nvl2"),
        F.nullif(F.col("l_linenumber"), F.lit(1)).alias("nullif"),
        F.nanvl(F.lit(float("nan")), F.col("l_tax")).alias("nanvl"), F.isnull(maybe).alias("isnull"),
    )


def run_hashes(spark: SparkSession, base: str) -> DataFrame:
    """MD5, SHA-1, SHA-256, CRC32, murmur3 and xxHash64 of document texts."""
    d = _t(spark, base, "documents")
    return d.select(
        "doc_id", F.md5("text").alias("md5"), F.sha1("text").alias("sha1"), F.sha2("text", 256).alias("sha256"),
        F.crc32("text").alias("crc32"), F.hash("text").alias("murmur3"), F.xxhash64("text").alias("xxhash64"),
    )


def run_row_context(spark: SparkSession, base: str) -> DataFrame:
    """Source file, partition id, a unique increasing id, the current database and seeded random numbers for every order row; a missing key stops the job."""
    o = _t(spark, base, "orders")
    return o.select("o_orderkey", F.input_file_name().alias("file"), F.spark_partition_id().alias("part"),
                    F.monotonically_increasing_id().alias("row_id"), F.current_database().alias("database"),
                    F.rand(7).alias("uniform"), F.randn(7).alias("normal"),
                    F.assert_true(F.col("o_orderkey").isNotNull(), "an order has no key").alias("checked"))


def run_collections(spark: SparkSession, base: str) -> DataFrame:
    """Arrays, membership, sizes, sorting, maps, text-to-map and named structs from part fields."""
    p = _t(spark, base, "part")
    words = F.split("p_name", " ")
    labels = F.create_map(F.lit("brand"), F.col("p_brand"), F.lit("type"), F.col("p_type"))
    return p.select(
        "p_partkey", F.array("p_brand", "p_type").alias("array"), F.array_contains(words, "green").alias("has_green"),
        F.size(words).alias("words"), F.sort_array(words).alias("sorted"),
        labels.alias("map"), F.map_keys(labels).alias("map_keys"), F.map_values(labels).alias("map_values"),
        F.str_to_map(F.concat(F.lit("size:"), F.col("p_size").cast("string"), F.lit(",brand:"), F.col("p_brand"))).alias("str_map"),
        F.named_struct(F.lit("k"), F.col("p_partkey"), F.lit("p"), F.col("p_retailprice")).alias("struct"),
    )


def run_json_extract(spark: SparkSession, base: str) -> DataFrame:
    """A field of the event props JSON by path and as a tuple."""
    e = _t(spark, base, "events")
    return e.select("event_id", F.get_json_object("props", "$.k").cast("int").alias("k"),
                    F.json_tuple("props", "k").alias("k_text"))


def run_json_struct(spark: SparkSession, base: str) -> DataFrame:
    """Parse props into a struct, filter on a field and serialise back."""
    e = _t(spark, base, "events").withColumn("p", F.from_json("props", "k INT"))
    return e.filter(F.col("p.k") > 50).select("event_id", F.col("p.k").alias("k"), F.to_json(F.struct("event_type", "p")).alias("json"))


def run_explode_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every word of every part name with its position."""
    p = _t(spark, base, "part")
    return p.select("p_partkey", F.posexplode(F.split("p_name", " ")).alias("pos", "word"))


def run_inline_stack(spark: SparkSession, base: str) -> DataFrame:
    """Columns to rows with stack, and an array of structs to rows with inline."""
    li = _t(spark, base, "lineitem")
    stacked = li.select("l_orderkey", "l_linenumber", F.expr("stack(2, 'quantity', l_quantity, 'discount', l_discount) AS (measure, value)"))
    pairs = F.array(F.struct(F.lit("tax").alias("measure"), F.col("l_tax").alias("value")))
    inlined = li.select("l_orderkey", "l_linenumber", F.inline(pairs))
    return stacked.unionByName(inlined)


# ---------------------------------------------------------------- user-defined functions


@pandas_udf(StringType())
def reverse_text(s: pd.Series) -> pd.Series:
    """Null-safe string reverse, vectorised over Arrow batches."""
    return s.map(lambda v: v[::-1] if isinstance(v, str) else None)


def partial_means(batches):
    """Sum and number of the non-NULL values of each key, for every batch of (key, value)."""
    for pdf in batches:
        grouped = pdf.groupby("key", dropna=False)["value"]
        yield pd.DataFrame({"total": grouped.sum(), "n": grouped.count()}).reset_index()[["key", "total", "n"]]


def run_udf_scalar(spark: SparkSession, base: str) -> DataFrame:
    """A registered vectorised UDF used from SQL and from the DataFrame API."""
    spark.udf.register("loomwork_reverse", reverse_text)
    c = _t(spark, base, "customer")
    return c.select("c_custkey", reverse_text("c_name").alias("reversed"), F.expr("loomwork_reverse(c_mktsegment)").alias("segment_reversed"))


def run_udaf_average(spark: SparkSession, base: str) -> DataFrame:
    """A custom mean per status next to the built-in one: each batch is reduced to sums and counts before the shuffle."""
    o = _t(spark, base, "orders")
    parts = o.select(F.col("o_orderstatus").alias("key"), F.col("o_totalprice").alias("value")).mapInPandas(partial_means, "key string, total double, n long")
    custom = parts.groupBy(F.col("key").alias("o_orderstatus")).agg(F.try_divide(F.sum("total"), F.sum("n")).alias("custom_mean"))
    builtin = o.groupBy(F.col("o_orderstatus").alias("_s")).agg(F.avg("o_totalprice").alias("builtin_mean"))
    j = custom.join(builtin, custom["o_orderstatus"].eqNullSafe(builtin["_s"]))
    return j.select("o_orderstatus", "custom_mean", "builtin_mean")


def _per_customer(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"o_custkey": [pdf["o_custkey"].iloc[0]], "orders": [len(pdf)],
                         "spend": [float(pdf["o_totalprice"].sum())]})


def run_map_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer order count and spend computed by a pandas function per group."""
    o = _t(spark, base, "orders").select("o_custkey", "o_totalprice")
    return o.groupBy("o_custkey").applyInPandas(_per_customer, "o_custkey long, orders long, spend double")


def _tag_batches(batches):
    for pdf in batches:
        pdf = pdf.copy()
        band = pd.cut(pdf["o_totalprice"], [float("-inf"), 50000, 200000, float("inf")], labels=["low", "mid", "high"])
        pdf["band"] = band.astype(object).where(band.notna(), None)
        yield pdf[["o_orderkey", "band"]]


def run_map_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Per-partition transform in Arrow batches (set-up happens once per partition)."""
    o = _t(spark, base, "orders").select("o_orderkey", "o_totalprice")
    return o.mapInPandas(_tag_batches, "o_orderkey long, band string")


def pipe_rows(df: DataFrame, columns: list[str], command: str, schema: str) -> DataFrame:
    """Stream each partition's rows through an external command (tab-separated in and out)."""
    view = f"pipe_input_{abs(hash((tuple(columns), command))) % 10**8}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(columns)
    return df.sparkSession.sql(f"SELECT TRANSFORM({cols}) USING '{command}' AS ({schema}) FROM {view}")


def run_pipe_rows(spark: SparkSession, base: str) -> DataFrame:
    """Nation rows piped through ``cat``: the rows come back unchanged, as text."""
    n = _t(spark, base, "nation")
    return pipe_rows(n, ["n_nationkey", "n_name", "n_regionkey"], "cat", "n_nationkey STRING, n_name STRING, n_regionkey STRING")
