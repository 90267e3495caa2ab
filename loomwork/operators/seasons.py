"""Per-game season statistics: cleaning, cohort z-scores and age/experience trends.

A cohort is every player row of one season.  Cohort statistics are computed as
grouped aggregates and joined back (one small row per season), never as a
window over a whole season, so a large season is not forced into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.session import output_dir
from loomwork.sources.tables import read_table

# The 25 statistic columns after Rk, Player, Pos, Age, Tm, in file order.
STAT_COLUMNS = [
    "g", "gs", "mp", "fg", "fga", "fg_pct", "x3p", "x3pa", "x3p_pct", "x2p", "x2pa", "x2p_pct", "efg_pct",
    "ft", "fta", "ft_pct", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]
# Counting metrics scored directly, with the output suffix of each; turnovers count against.
COUNT_METRICS = {"x3p": "3p", "trb": "trb", "ast": "ast", "stl": "stl", "blk": "blk", "tov": "tov", "pts": "pts"}
NEGATED = {"tov"}
# Rate metrics weighted by attempts: rate column -> (attempts column, output suffix).
RATE_METRICS = {"fg_pct": ("fga", "fg"), "ft_pct": ("fta", "ft")}
METRIC_ORDER = ["fg", "ft", "3p", "trb", "ast", "stl", "blk", "tov", "pts"]
TOTAL_TEAM = "TOT"


def clean_season_stats(lines: DataFrame) -> DataFrame:
    """Typed player rows from per-game CSV lines tagged with the file's season year."""
    f = F.split(F.col("line"), ",", -1)
    rows = lines.filter(F.trim("line") != "").withColumn("_f", f)
    rows = rows.filter((F.size("_f") == 30) & (F.trim(F.get(F.col("_f"), 0)) != "Rk"))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    def zero_if_empty(c: Column) -> Column:
        return F.when(F.trim(c) == "", F.lit("0")).otherwise(c)

    is_int = r"^\s*[+-]?[0-9]+\s*$"
    stats = {name: zero_if_empty(field(5 + i)) for i, name in enumerate(STAT_COLUMNS)}
    checks = [zero_if_empty(field(0)).rlike(is_int), zero_if_empty(field(3)).rlike(is_int), stats["g"].rlike(is_int)]
    checks += [c.try_cast("double").isNotNull() for c in stats.values()]
    valid = reduce(lambda a, b: a & b, checks)
    rows = rows.filter(valid)
    player = F.trim(F.regexp_replace(F.trim(field(1)), r"\*+$", ""))
    return rows.select(
        "file_name",
        F.regexp_extract("file_name", r"_(\d{4})_", 1).cast("int").alias("year"),
        player.alias("player"),
        field(2).alias("pos"),
        F.trim(zero_if_empty(field(3))).cast("int").alias("age"),
        field(4).alias("tm"),
        *[c.try_cast("double").alias(name) for name, c in stats.items()],
    )


def top_k_per_season(stats: DataFrame, k: int = 3) -> DataFrame:
    """The k highest points-per-game rows of each season (team-total rows excluded), ties kept as rows."""
    w = Window.partitionBy("year").orderBy(F.col("pts").desc(), F.col("player").asc(), F.col("tm").asc())
    rows = stats.filter(F.col("tm") != TOTAL_TEAM)
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("year", "rank", "player", "tm", "pts")
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def composite_scores(stats: DataFrame, by: str = "year", keep: list[str] | None = None) -> DataFrame:
    """Per-cohort z-scores of nine metrics, their normalised forms and totals, one row per input row.

    Two grouped aggregates per cohort: the plain mean of each rate, then mean,
    sample stddev, min and max of every metric value.  A z-score is an increasing
    (or, negated, decreasing) function of the value, so the normaliser
    max(|min z|, |max z|) follows from the value's min and max without a third pass."""
    keep = keep or []
    rate_means = stats.groupBy(by).agg(*[F.avg(r).alias(f"_mr_{r}") for r in RATE_METRICS])
    x = stats.join(rate_means, by)
    for rate, (att, suf) in RATE_METRICS.items():
        x = x.withColumn(f"_w_{suf}", (F.col(rate) - F.col(f"_mr_{rate}")) * F.col(att))
    values = {suf: F.col(f"_w_{suf}") for _, (_, suf) in RATE_METRICS.items()}
    values.update({suf: F.col(col) for col, suf in COUNT_METRICS.items()})
    x = x.select("*", *[v.alias(f"_v_{s}") for s, v in values.items()])

    aggs = []
    for s in METRIC_ORDER:
        v = f"_v_{s}"
        aggs += [F.avg(v).alias(f"_mu_{s}"), F.stddev_samp(v).alias(f"_sd_{s}"),
                 F.min(v).alias(f"_lo_{s}"), F.max(v).alias(f"_hi_{s}")]
    n = x.join(x.groupBy(by).agg(*aggs), by)
    negated = {COUNT_METRICS[c] for c in NEGATED}
    for s in METRIC_ORDER:
        mu, sd = F.col(f"_mu_{s}"), F.col(f"_sd_{s}")
        zval = F.when(sd > 0, F.try_divide(F.col(f"_v_{s}") - mu, sd))
        if s in negated:
            zval = -zval
        bound = F.when(sd > 0, F.try_divide(F.greatest(F.abs(F.col(f"_lo_{s}") - mu), F.abs(F.col(f"_hi_{s}") - mu)), sd))
        n = n.withColumn(f"z_{s}", zval)
        n = n.withColumn(f"n_{s}", F.when(bound != 0, F.try_divide(F.col(f"z_{s}"), bound)))

    count_z = [_zero_if_null(F.col(f"z_{COUNT_METRICS[c]}")) for c in COUNT_METRICS]
    raw_w = [_zero_if_null(F.col(f"_w_{suf}")) for _, (_, suf) in RATE_METRICS.items()]
    n = n.withColumn("z_total", reduce(lambda a, b: a + b, count_z + raw_w))
    n = n.withColumn("z_total_std", reduce(lambda a, b: a + b, [_zero_if_null(F.col(f"z_{s}")) for s in METRIC_ORDER]))
    n = n.withColumn("n_total", reduce(lambda a, b: a + b, [_zero_if_null(F.col(f"n_{s}")) for s in METRIC_ORDER]))
    out = [by, "player", "tm", *keep]
    out += [f"z_{s}" for s in METRIC_ORDER] + [f"n_{s}" for s in METRIC_ORDER] + ["z_total", "z_total_std", "n_total"]
    return n.select(*out)


def score_trends(scores: DataFrame) -> DataFrame:
    """Composite scores and their season-on-season changes summarised by age and by experience.

    ``scores`` needs year, player, tm, age, z_total and n_total."""
    pick = scores.groupBy("player", "year").agg(
        F.max(F.struct((F.col("tm") == TOTAL_TEAM).alias("_tot"), F.col("z_total").alias("_z"),
                       F.col("n_total").alias("_n"), F.col("age").alias("_age"))).alias("_p")
    ).select("player", "year", F.col("_p._z").alias("z_total"), F.col("_p._n").alias("n_total"),
             F.col("_p._age").alias("age"))
    first_age = pick.groupBy("player").agg(F.min("age").alias("_a0"))
    w = Window.partitionBy("player").orderBy("year")
    t = (
        pick.join(first_age, "player")
        .withColumn("experience", F.col("age") - F.col("_a0"))
        .withColumn("dz", F.col("z_total") - F.lag("z_total").over(w))
        .withColumn("dn", F.col("n_total") - F.lag("n_total").over(w))
    )
    metrics = ["z_total", "n_total", "dz", "dn"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std"),
                 F.max(m).alias(f"{m}_max"), F.min(m).alias(f"{m}_min")]
    by_age = t.groupBy(F.col("age").alias("axis_value")).agg(*aggs).withColumn("axis", F.lit("age"))
    by_exp = t.groupBy(F.col("experience").alias("axis_value")).agg(*aggs).withColumn("axis", F.lit("experience"))
    cols = ["axis", "axis_value", "rows"] + [f"{m}_{s}" for m in metrics for s in ("mean", "std", "max", "min")]
    return by_age.unionByName(by_exp).select(*cols)


# ------------------------------------------------------------ query wrappers


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return clean_season_stats(read_table(spark, base, "season_lines"))


def _stored_stats(spark: SparkSession, base: str) -> DataFrame:
    """Clean once into the per-game table (partitioned by year) and read it back typed."""
    path = output_dir(spark, "seasons", "per_game")
    stats = _stats(spark, base)
    stats.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.schema(stats.schema).parquet(path).select(*stats.columns)


def run_clean_season_stats(spark: SparkSession, base: str) -> DataFrame:
    return _stored_stats(spark, base)


def run_top_k_per_group(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return top_k_per_season(_stats(spark, base), k)


def run_composite_scores(spark: SparkSession, base: str) -> DataFrame:
    return composite_scores(_stored_stats(spark, base))


def run_score_trends(spark: SparkSession, base: str) -> DataFrame:
    scores = composite_scores(_stored_stats(spark, base), keep=["age"]).checkpoint(eager=True)
    return score_trends(scores)
