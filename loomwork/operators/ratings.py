"""User ratings of catalogue titles: ETL, summaries, sampling and recommendation.

Inputs: ``ratings(user_id, item_id, rating, rate_time)``,
``rating_users(user_id, age, gender, occupation, zip_code)`` and
``rating_items(movie_id, title, release_date, video_release_date, imdb_url, genre_flags)``.
Joins to the user and title tables are left to the planner (adaptive execution
broadcasts a side only when its measured size is under the threshold).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import epoch_to_ntz, seeded_unit
from loomwork.functions.ranking import global_row_number
from loomwork.session import output_dir, ship_package
from loomwork.sources.tables import read_table

# Genre flags of a title, in the order they appear in genre_flags.
GENRES = [
    "unknown", "action", "adventure", "animation", "children", "comedy", "crime", "documentary", "drama",
    "fantasy", "film_noir", "horror", "musical", "mystery", "romance", "sci_fi", "thriller", "war", "western",
]

RATING_TZ_OFFSET_SECONDS = 8 * 3600
DEFAULT_SEED = 42


# ---------------------------------------------------------------- summaries


def rating_pivot(ratings: DataFrame) -> DataFrame:
    """Per title, counts of each star value as columns r1..r5 (NULL where none) and the total."""
    cols = [F.sum(F.when(F.col("rating") == k, F.lit(1))).cast("long").alias(f"r{k}") for k in range(1, 6)]
    return ratings.groupBy("item_id").agg(*cols, F.count(F.lit(1)).alias("total"))


def rating_rollup(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Counts and means over rollup(occupation, gender); level tells a subtotal from a real NULL."""
    j = ratings.join(users, "user_id")
    return j.rollup("occupation", "gender").agg(
        (F.grouping("occupation") + F.grouping("gender")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_moments(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Distribution shape of ratings per occupation and its link to age.

    Statistics that are undefined (too few rows, zero variance) are NULL; the
    correlation is written out so a constant column gives NULL rather than a
    division error."""
    j = ratings.join(users, "user_id")
    both = F.col("age").isNotNull()
    x = F.when(both, F.col("age").cast("double"))
    y = F.when(both, F.col("rating").cast("double"))
    return j.groupBy("occupation").agg(
        F.count("rating").alias("n"),
        F.avg("rating").alias("mean"),
        F.var_samp("rating").alias("var_samp"),
        F.stddev_samp("rating").alias("std_samp"),
        F.stddev_pop("rating").alias("std_pop"),
        F.skewness("rating").alias("skewness"),
        F.kurtosis("rating").alias("kurtosis"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("corr_age"),
        F.covar_pop(x, y).alias("covar_pop"),
    )


def count_estimate(ratings: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED, z: float = 1.96) -> DataFrame:
    """Counts per rating estimated from a reproducible hash sample, with a normal-approximation interval."""
    keep = seeded_unit(seed, "user_id", "item_id", "rating", "rate_time") < fraction
    counts = ratings.filter(keep).groupBy("rating").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    half = z * F.sqrt(F.col("_c") * (1 - fraction)) / fraction
    est = F.col("_c") / fraction
    return counts.select("rating", est.alias("estimate"), (est - half).alias("low"), (est + half).alias("high"))


def exact_stratified_sample(
    df: DataFrame, stratum: str, fraction: Column, seed: int, id_cols: list[str], buckets: int = 1024
) -> DataFrame:
    """Exactly ceil(fraction * n) rows per stratum, chosen by a seeded hash.

    The k-th smallest hash of each stratum is found without sorting a whole
    stratum in one task: hashes are counted in ``buckets`` ranges per stratum,
    a running count over those small summaries finds the bucket holding the
    cut, and only that bucket is ranked row by row."""
    u = seeded_unit(seed, *id_cols)
    h = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = h.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(stratum).orderBy("_b")
    sizes = (
        sizes.withColumn("_before", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(stratum)))
    )
    with_k = sizes.join(
        h.select(stratum, fraction.alias("_f")).dropDuplicates([stratum]), stratum
    ).withColumn("_k", F.ceil(F.col("_f") * F.col("_n")).cast("long"))
    plan = with_k.select(stratum, "_b", "_before", "_cnt", "_k")
    j = h.join(plan, [stratum, "_b"])
    whole = j.filter(F.col("_before") + F.col("_cnt") <= F.col("_k"))
    cut = j.filter((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_cnt") > F.col("_k")))
    rank = F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_u", *id_cols))
    cut = cut.withColumn("_r", rank).filter(F.col("_before") + F.col("_r") <= F.col("_k")).drop("_r")
    return whole.unionByName(cut).drop("_u", "_b", "_before", "_cnt", "_k")


def sample_users(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every user of occupation 'none' and a tenth (rounded up) of every other occupation."""
    fraction = F.when(F.col("occupation") == "none", F.lit(1.0)).otherwise(F.lit(0.1))
    picked = exact_stratified_sample(users, "occupation", fraction, seed, ["user_id"])
    return picked.select("user_id", "age", "gender", "occupation", "zip_code")


def split_users(users: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible train/test assignment by a seeded hash of the user id."""
    cut = weights[0] / (weights[0] + weights[1])
    u = seeded_unit(seed, "user_id")
    return users.select("user_id", F.when(u < cut, "train").otherwise("test").alias("split"))


def cogroup_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per user key, the sorted rated item ids (repeats kept) and the profile occupations."""
    items = ratings.groupBy("user_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    occ = users.groupBy("user_id").agg(F.collect_list("occupation").alias("occupations"))
    j = items.join(occ, "user_id", "full")
    return j.select(
        "user_id",
        F.coalesce(F.col("items"), F.array().cast("array<bigint>")).alias("items"),
        F.coalesce(F.col("occupations"), F.array().cast("array<string>")).alias("occupations"),
    )


def audience_segments(ratings: DataFrame, users: DataFrame, items: DataFrame, genre: str = "action") -> DataFrame:
    """Distinct (age, gender, occupation) of users who rated a title of ``genre`` above 3."""
    idx = GENRES.index(genre)
    titles = items.filter(F.get(F.col("genre_flags"), idx) == 1).select(F.col("movie_id").alias("item_id"))
    raters = ratings.filter(F.col("rating") > 3).join(titles, "item_id", "left_semi").select("user_id").distinct()
    return users.join(raters, "user_id", "left_semi").select("age", "gender", "occupation").distinct()


def graph_triplets(ratings: DataFrame, users: DataFrame, items: DataFrame, min_rating: int = 4) -> DataFrame:
    """Rating edges with their user's occupation and title's name ('unknown' for missing vertices)."""
    e = ratings.filter(F.col("rating") >= min_rating)
    u = users.select("user_id", F.col("occupation").alias("_occ"))
    i = items.select(F.col("movie_id").alias("item_id"), F.col("title").alias("_title"))
    j = e.join(u, "user_id", "left").join(i, "item_id", "left")
    return j.select(
        F.col("user_id").alias("src_id"),
        F.coalesce(F.col("_occ"), F.lit("unknown")).alias("src_attr"),
        "rating",
        F.col("item_id").alias("dst_id"),
        F.coalesce(F.col("_title"), F.lit("unknown")).alias("dst_attr"),
    )


def genre_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (rating, genre flagged on its title)."""
    names = F.array(*[F.lit(g) for g in GENRES])
    flagged = items.select(
        F.col("movie_id").alias("item_id"),
        F.filter(
            F.transform(F.col("genre_flags"), lambda f, i: F.when(f == 1, F.get(names, i))),
            lambda g: g.isNotNull(),
        ).alias("_genres"),
    )
    return ratings.join(flagged, "item_id").select(F.explode("_genres").alias("genre"), "rating")


def _percentile_from_histogram(hist: Column, n: Column, p: float) -> Column:
    """Linear-interpolated percentile from a sorted array of (v, cum) counts."""
    pos = (n - 1).cast("double") * p
    lo_r = F.floor(pos)
    hi_r = F.ceil(pos)

    def at(rank: Column) -> Column:
        return F.get(F.filter(hist, lambda x: x["cum"] > rank), 0)["v"]

    lo = at(lo_r).cast("double")
    hi = at(hi_r).cast("double")
    return lo + (pos - lo_r) * (hi - lo)


def rating_percentiles(ratings: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact and approximate rating percentiles per genre.

    Exact percentiles come from a value histogram (counts per distinct rating),
    so no genre's ratings are ever gathered in one place; the approximate ones
    use the mergeable percentile sketch."""
    gr = genre_ratings(ratings, items)
    hist = gr.groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("c").over(w))
    exact = hist.groupBy("genre").agg(
        F.array_sort(F.collect_list(F.struct(F.col("cum").alias("cum"), F.col("rating").alias("v")))).alias("_h"),
        F.sum("c").alias("ratings"),
    )
    exact = exact.select(
        "genre",
        "ratings",
        *[_percentile_from_histogram(F.col("_h"), F.col("ratings"), p).alias(f"p{int(p * 100)}_exact") for p in (0.25, 0.5, 0.9)],
    )
    approx = gr.groupBy("genre").agg(
        F.percentile_approx(F.col("rating").cast("double"), [0.5, 0.9], accuracy).alias("_a")
    )
    j = exact.join(approx, "genre")
    return j.select(
        "genre", "ratings", "p25_exact", "p50_exact", "p90_exact",
        F.get(F.col("_a"), 0).alias("p50_approx"), F.get(F.col("_a"), 1).alias("p90_approx"),
    )


# ---------------------------------------------------------------- ETL


def with_local_time(ratings: DataFrame, offset_seconds: int = RATING_TZ_OFFSET_SECONDS) -> DataFrame:
    """Add rate_time_text, year and month (yyyyMM) of rate_time shown at a fixed UTC offset."""
    local = epoch_to_ntz(F.col("rate_time") + F.lit(offset_seconds))
    return ratings.select(
        "user_id", "item_id", "rating", "rate_time",
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("rate_time_text"),
        F.year(local).alias("year"),
        (F.year(local) * 100 + F.month(local)).alias("month"),
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Titles with percent-decoded URLs and empty dates read as NULL."""
    def empty_null(c: str) -> Column:
        return F.when(F.trim(F.col(c)) != "", F.col(c))

    return items.select(
        "movie_id",
        "title",
        empty_null("release_date").alias("release_date"),
        empty_null("video_release_date").alias("video_release_date"),
        F.try_url_decode(F.regexp_replace(F.col("imdb_url"), r"\+", "%2B")).alias("imdb_url"),
        "genre_flags",
    )


def similar_titles(ratings: DataFrame, items: DataFrame, k: int = 10, min_common: int = 3, list_size: int = 100) -> DataFrame:
    """For every title the ``k`` others that are most often liked by the same users: common users over all users who like either.

    A user's liked titles form lists of about ``list_size``.  Every two lists of a user meet in a
    row of their own, so the titles of a very active user are compared in many tasks, and their
    pairs are counted before they are shuffled.  Titles with fewer than ``min_common`` users can't have a partner and go first."""
    likes = ratings.where("rating > 3").select("user_id", "item_id").distinct()
    users = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_common)
    likes = likes.join(users, "item_id", "left_semi")
    lists = F.ceil(F.count(F.lit(1)) / list_size).alias("lists")
    dealt = likes.join(likes.groupBy("user_id").agg(lists), "user_id").withColumn("list", F.pmod(F.xxhash64("item_id"), F.col("lists")))
    titles = dealt.groupBy("user_id", "list", "lists").agg(F.collect_list("item_id").alias("titles"))
    left = titles.select("user_id", F.explode(F.sequence("list", F.col("lists") - 1)).alias("list"), F.col("titles").alias("others"), F.col("list").alias("own"))
    met = left.join(titles, ["user_id", "list"])
    # Within one list each pair comes once; between two lists all pairs are new.
    pairs = met.select(F.explode("titles").alias("x"), "others", (F.col("own") == F.col("list")).alias("same")).select(
        "x", F.explode("others").alias("y"), "same").where("x <> y AND (x < y OR NOT same)")
    common = pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= min_common)
    sized = common.join(users.toDF("a", "a_users"), "a").join(users.toDF("b", "b_users"), "b").withColumn(
        "similarity", F.col("common") / (F.col("a_users") + F.col("b_users") - F.col("common")))
    both = sized.select(F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_id")),
                                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_id")))).alias("_p"), "common", "similarity")
    order = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("common").desc(), "similar_id")
    best = both.select("_p.*", "common", "similarity").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = items.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return best.join(names, "similar_id", "left").select("item_id", "rank", "similar_id", "similar_title", "common", "similarity")


def write_dynamic_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Write ``df`` partitioned by ``cols``, replacing only the partitions it touches."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def ratings_etl(spark: SparkSession, ratings: DataFrame, users: DataFrame, items: DataFrame, out: str) -> DataFrame:
    """Load all ratings by (year, month), and the users and titles tables; each replaces what an earlier load wrote."""
    with_local_time(ratings).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(f"{out}/ratings")
    users.write.mode("overwrite").parquet(f"{out}/users")
    clean_items(items).write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/ratings").select(
        "user_id", "item_id", "rating", "rate_time", "rate_time_text", "year", "month"
    )


def composite_key(ratings: DataFrame) -> DataFrame:
    """Row key = 12-digit user + yyyyMMdd (UTC) + 12-digit item; wider numbers are kept whole."""
    day = F.date_format(epoch_to_ntz(F.col("rate_time")), "yyyyMMdd")
    key = F.concat(F.format_string("%012d", F.col("user_id")), day, F.format_string("%012d", F.col("item_id")))
    return ratings.withColumn("key", key)


def composite_key_search(ratings: DataFrame, user: int, start: str, stop: str) -> DataFrame:
    """One user's ratings with a day in [start, stop], found by a range on the composite key."""
    prefix = f"{user:012d}"
    keyed = composite_key(ratings).filter(F.col("user_id") == user)
    # Item digits follow the date, so every key of the stop day sorts below stop + DEL.
    found = keyed.filter((F.col("key") >= prefix + start) & (F.col("key") < prefix + stop + "\x7f"))
    return found.select("key", "item_id", "rating")


# ---------------------------------------------------------------- models


def _als(rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = DEFAULT_SEED):
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
        coldStartStrategy="drop", seed=seed,
    )


class RatingModel(NamedTuple):
    """A fitted model, and the ids behind its user and item numbers (None where these are the ids themselves)."""

    fitted: ALSModel
    users: DataFrame | None
    items: DataFrame | None


def _numbers(ratings: DataFrame) -> list[DataFrame | None]:
    """(id, number) of all users and of all items, or None where every id fits the 32 bits that the model takes."""
    ids = ["user_id", "item_id"]
    ends = ratings.agg(*[end(i) for i in ids for end in (F.min, F.max)]).first()
    wide = [any(end is not None and not -(1 << 31) <= end < 1 << 31 for end in ends[k:k + 2]) for k in (0, 2)]
    return [
        global_row_number(ratings.select(F.col(i).alias("id")).distinct(), [F.col("id")], "number").select("id", F.col("number").cast("int"))
        if w else None for i, w in zip(ids, wide)
    ]


def _als_input(ratings: DataFrame, users: DataFrame | None, items: DataFrame | None) -> DataFrame:
    data = ratings.dropDuplicates()
    for name, numbers in (("user_id", users), ("item_id", items)):
        if numbers is not None:
            data = data.join(numbers.withColumnRenamed("id", name), name).drop(name).withColumnRenamed("number", name)
    return data.select(
        F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )


def als_evaluate(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on a seeded 80% split; RMSE on the 20% whose user and item were seen in training.

    The model learns how ratings differ from the training mean, which is added back to its predictions."""
    data = _als_input(ratings, *_numbers(ratings))
    train, test = data.randomSplit([0.8, 0.2], seed)
    train = train.checkpoint(eager=True)
    test = test.checkpoint(eager=True)
    mean = float(train.agg(F.avg("rating")).first()[0] or 0.0)
    model = _als(seed=seed).fit(train.withColumn("rating", (F.col("rating") - mean).cast("float")))
    pred = model.transform(test).withColumn("prediction", F.col("prediction") + mean)
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    return pred.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        train_rows.alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def als_model(ratings: DataFrame, seed: int = DEFAULT_SEED) -> RatingModel:
    users, items = _numbers(ratings)
    return RatingModel(_als(seed=seed).fit(_als_input(ratings, users, items)), users, items)


def _blocks(factors: DataFrame, ids: DataFrame | None, size: int) -> DataFrame:
    """Factor vectors under their own ids, in blocks of about ``size``, highest id first."""
    if ids is not None:
        factors = factors.withColumnRenamed("id", "number").join(ids, "number")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "features": []}), *batches]).sort_values("id", ascending=False)
        if len(rows):
            yield pd.DataFrame({"ids": [rows["id"].to_numpy("int64").tobytes()], "vectors": [np.stack(rows["features"]).astype("float32").tobytes()]})

    rows = factors.select(F.col("id").cast("long").alias("id"), "features")
    return rows.repartition(-(-factors.count() // size) or 1).mapInPandas(pack, "ids binary, vectors binary")


def best_matches(vectors: np.ndarray, others: np.ndarray, k: int, strip: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``vectors`` and ``others`` of each vector's k highest products, with the products, a strip of vectors at a time.

    The k-th highest of the peaks of 64 columns each is a lower bound for the k-th highest product, so few products are sorted."""
    whole = len(others) // 64 * 64
    for at in range(0, len(vectors), strip):
        scores = vectors[at:at + strip] @ others.T
        if whole >= 64 * k:
            peaks = scores[:, :whole].reshape(len(scores), 64, -1).max(axis=1)
            high = np.flatnonzero(scores >= np.partition(peaks, -k, axis=1)[:, -k, None])
        else:
            high = np.arange(scores.size)
        rows, columns = np.divmod(high, len(others))
        found = scores.ravel()[high]
        order = np.lexsort((-found, rows))
        rows = rows[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        yield at + rows[best], columns[order][best], found[order][best]


def als_recommend(model: RatingModel, k: int = 10) -> DataFrame:
    """Top k titles per user and top k users per title, ranked by predicted score; of equal scores, the higher id comes first.

    Every user meets every title: blocks of both are multiplied, and only the k best of each block go on."""
    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, other_ids, others in batch.itertuples(index=False, name=None):
                ids, other_ids = np.frombuffer(ids, "int64"), np.frombuffer(other_ids, "int64")
                both = [np.frombuffer(v, "float32").reshape(len(i), -1) for v, i in ((vectors, ids), (others, other_ids))]
                for rows, columns, scores in best_matches(*both, k):
                    yield pd.DataFrame({"id": ids[rows], "other_id": other_ids[columns], "score": scores.astype("float64")})

    def ranked(side: str, one: tuple, other: tuple) -> DataFrame:
        pairs = _blocks(*one, 4096).crossJoin(_blocks(*other, 65536).toDF("other_ids", "others"))
        place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.desc("other_id")))
        rows = pairs.mapInPandas(matched, "id long, other_id long, score double").withColumn("rank", place).where(F.col("rank") <= k)
        return rows.select(F.lit(side).alias("side"), "id", "rank", "other_id", "score")

    ship_package(model.fitted.userFactors.sparkSession)
    users, items = (model.fitted.userFactors, model.users), (model.fitted.itemFactors, model.items)
    return ranked("user", users, items).unionByName(ranked("item", items, users))


def als_publish(recs: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k best titles with their catalogue names."""
    top = recs.filter((F.col("side") == "user") & (F.col("rank") <= k))
    names = items.select(F.col("movie_id"), "title")
    return top.join(names, top["other_id"] == names["movie_id"]).select(
        F.col("id").alias("user_id"), "rank", "movie_id", "title", "score"
    )


# ------------------------------------------------------------ query wrappers


def _r(spark, base):
    return read_table(spark, base, "ratings")


def _u(spark, base):
    return read_table(spark, base, "rating_users")


def _i(spark, base):
    return read_table(spark, base, "rating_items")


def run_rating_pivot(spark: SparkSession, base: str) -> DataFrame:
    return rating_pivot(_r(spark, base))


def run_rating_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rating_rollup(_r(spark, base), _u(spark, base))


def run_rating_moments(spark: SparkSession, base: str) -> DataFrame:
    return rating_moments(_r(spark, base), _u(spark, base))


def run_count_estimate(spark: SparkSession, base: str) -> DataFrame:
    return count_estimate(_r(spark, base))


def run_sample_stratified(spark: SparkSession, base: str) -> DataFrame:
    return sample_users(_u(spark, base))


def run_random_split(spark: SparkSession, base: str) -> DataFrame:
    return split_users(_u(spark, base))


def run_cogroup_users(spark: SparkSession, base: str) -> DataFrame:
    return cogroup_users(_r(spark, base), _u(spark, base))


def run_audience_segments(spark: SparkSession, base: str) -> DataFrame:
    return audience_segments(_r(spark, base), _u(spark, base), _i(spark, base))


def run_graph_triplets(spark: SparkSession, base: str) -> DataFrame:
    return graph_triplets(_r(spark, base), _u(spark, base), _i(spark, base))


def run_rating_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return rating_percentiles(_r(spark, base), _i(spark, base))


def run_ratings_etl(spark: SparkSession, base: str) -> DataFrame:
    return ratings_etl(spark, _r(spark, base), _u(spark, base), _i(spark, base), output_dir(spark, "ratings_etl"))


def run_composite_key_search(spark: SparkSession, base: str, user: int | None = None,
                             start: str = "20200101", stop: str = "20201231") -> DataFrame:
    r = _r(spark, base)
    if user is None:
        user = r.agg(F.min("user_id")).first()[0]
    return composite_key_search(r, int(user), start, stop)


def run_similar_titles(spark: SparkSession, base: str) -> DataFrame:
    return similar_titles(_r(spark, base), _i(spark, base))


def run_als_evaluate(spark: SparkSession, base: str) -> DataFrame:
    return als_evaluate(_r(spark, base))


def run_als_recommend(spark: SparkSession, base: str) -> DataFrame:
    return als_recommend(als_model(_r(spark, base)))


def run_als_publish(spark: SparkSession, base: str) -> DataFrame:
    out = output_dir(spark, "serving", "user_top_titles")
    published = als_publish(als_recommend(als_model(_r(spark, base))), _i(spark, base))
    published.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_rating_partition_overwrite(spark: SparkSession, base: str, month: int = 202006) -> DataFrame:
    from loomwork.session import fresh_dir

    path = fresh_dir(spark, "ratings_by_month")
    rows = with_local_time(_r(spark, base))
    write_dynamic_partitions(rows, path, ["year", "month"])
    write_dynamic_partitions(rows.filter(F.col("month") == month), path, ["year", "month"])
    return spark.read.parquet(path).select(
        "user_id", "item_id", "rating", "rate_time", "rate_time_text", "year", "month"
    )
