"""PageRank against a plain loop, and the sampling and model laws of the rating jobs."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators import catalogue, ratings
from loomwork.session import output_dir
from tests.oracle import assert_same, duck


def _brute_pagerank(edges, rounds=9):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        got = defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, []):
                got[d] += r / len(out[s])
        ranks = {n: 0.15 + 0.85 * v for n, v in got.items()}
    return ranks


def _roots(links):
    """Smallest node reachable from every node, by following links one at a time."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    roots = {}
    for start in sorted(near):
        waiting = [] if start in roots else [start]
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting += near[node]
    return roots


def test_people_of_shared_titles_form_groups(spark, data_root):
    for folder in ("sf0.01", "odd"):
        movies = catalogue.parse_movies(spark.read.parquet(f"{data_root}/{folder}/movie_details.parquet"))
        casts, titles = defaultdict(set), defaultdict(set)
        for r in movies.select("movie_id", "directors", "writers", "stars").collect():
            casts[r.movie_id] |= {*r.directors, *r.writers, *r.stars}
        for title, people in casts.items():
            for person in people:
                titles[person].add(title)
        roots = _roots([(person, other) for people in casts.values() for person in people for other in [min(people)]])
        sizes = Counter(roots.values())
        got = {tuple(r) for r in catalogue.collaboration_groups(movies).collect()}
        assert got == {(p, g, sizes[g], len(titles[p])) for p, g in roots.items()} and len(sizes) > 1


def test_lists_of_any_size_give_the_same_similar_titles(spark, sf001):
    sql = (Path(ratings.__file__).parent / "sql/similar_titles.sql").read_text()
    rated, items = spark.read.parquet(f"{sf001}/ratings.parquet"), spark.read.parquet(f"{sf001}/rating_items.parquet")
    for size in (2, 9):
        assert_same(ratings.similar_titles(rated.union(rated.limit(500)), items, list_size=size), duck(sf001, sql))


def test_stratified_sample_is_exact(spark, sf001):
    users = spark.read.parquet(f"{sf001}/rating_users.parquet")
    sample = ratings.sample_users(users)
    sizes = {r.occupation: r[1] for r in users.groupBy("occupation").count().collect()}
    got = {r.occupation: r[1] for r in sample.groupBy("occupation").count().collect()}
    want = {o: math.ceil((1.0 if o == "none" else 0.1) * n) for o, n in sizes.items()}
    assert got == want
    assert sample.select("user_id").distinct().count() == sample.count()
    assert sample.exceptAll(users).count() == 0
    assert sorted(r.user_id for r in ratings.sample_users(users).collect()) == sorted(r.user_id for r in sample.collect())


def test_stratified_sample_exact_with_tiny_buckets(spark):
    df = spark.range(5000).select(F.col("id").alias("user_id"), (F.col("id") % 3).cast("string").alias("g"))
    frac = F.when(F.col("g") == "0", 0.37).otherwise(0.01)
    got = {r.g: r[1] for r in ratings.exact_stratified_sample(df, "g", frac, 7, ["user_id"], buckets=16).groupBy("g").count().collect()}
    assert got == {"0": math.ceil(0.37 * 1667), "1": math.ceil(0.01 * 1667), "2": math.ceil(0.01 * 1666)}


def test_random_split_laws(spark, sf001):
    users = spark.read.parquet(f"{sf001}/rating_users.parquet")
    a = ratings.split_users(users)
    b = ratings.split_users(users)
    n = users.count()
    assert a.count() == n and a.select("user_id").distinct().count() == n
    assert a.exceptAll(b).count() == 0
    train = a.filter(F.col("split") == "train").count()
    assert abs(train - 0.8 * n) <= 3 * math.sqrt(n * 0.8 * 0.2)


def test_count_estimate_interval(spark, data_root):
    # At sf0.01 a value with ~1000 rows has a sampling error near 9%, so the 10% law is checked at sf0.1.
    r = spark.read.parquet(f"{data_root}/sf0.1/ratings.parquet")
    truth = {x.rating: x[1] for x in r.groupBy("rating").count().collect()}
    for row in ratings.count_estimate(r).collect():
        assert row.low <= row.estimate <= row.high
        if truth[row.rating] >= 1000:
            assert abs(row.estimate - truth[row.rating]) <= 0.1 * truth[row.rating]
            assert row.low <= truth[row.rating] <= row.high


def test_percentiles_exact_and_approx(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    i = spark.read.parquet(f"{sf001}/rating_items.parquet")
    pdf = ratings.genre_ratings(r, i).toPandas()
    got = {x.genre: x for x in ratings.rating_percentiles(r, i).collect()}
    for genre, g in pdf.groupby("genre"):
        vals = g["rating"].sort_values().to_numpy()
        for p, name in ((0.25, "p25_exact"), (0.5, "p50_exact"), (0.9, "p90_exact")):
            pos = p * (len(vals) - 1)
            lo, hi = vals[math.floor(pos)], vals[math.ceil(pos)]
            assert math.isclose(getattr(got[genre], name), lo + (pos - math.floor(pos)) * (hi - lo))
        for p, name in ((0.5, "p50_approx"), (0.9, "p90_approx")):
            rank_lo = (vals < getattr(got[genre], name)).sum()
            rank_hi = (vals <= getattr(got[genre], name)).sum()
            target = p * len(vals)
            assert rank_lo - 0.01 * len(vals) - 1 <= target <= rank_hi + 0.01 * len(vals) + 1


def test_als_evaluate_accounting(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    row = ratings.als_evaluate(r).first()
    distinct = r.dropDuplicates().count()
    assert row.train_rows + row.test_rows <= distinct
    assert math.isfinite(row.rmse)


def test_als_recommend_shape(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ratings.parquet")
    recs = ratings.als_recommend(ratings.als_model(r)).cache()
    per = recs.groupBy("side", "id").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    users = r.select("user_id").distinct().count()
    assert per.filter(F.col("side") == "user").count() == users


def test_recommendations_equal_those_of_the_fitted_model(spark, sf001):
    model = ratings.als_model(spark.read.parquet(f"{sf001}/ratings.parquet"))
    found = ratings.als_recommend(model).cache()
    for side, own in (("user", model.fitted.recommendForAllUsers(10)), ("item", model.fitted.recommendForAllItems(10))):
        expected = {r[0]: [x.rating for x in r.recommendations] for r in own.collect()}
        got = {}
        for r in found.where(F.col("side") == side).orderBy("id", "rank").collect():
            got.setdefault(r.id, []).append(r.score)
        assert got.keys() == expected.keys()
        assert all(np.allclose(got[i], expected[i], rtol=1e-4, atol=1e-4) for i in got)


@pytest.mark.parametrize("others", [3, 640, 1000])
def test_best_matches_equal_a_full_sort(others):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(300, 10)).astype("float32"), rng.normal(size=(others, 10)).astype("float32")
    found = [np.concatenate(part) for part in zip(*ratings.best_matches(a, b, 10))]
    assert found[0].tolist() == np.repeat(np.arange(300), min(10, others)).tolist()
    assert np.allclose(found[2].reshape(300, -1), -np.sort(-(a @ b.T), axis=1)[:, :10], atol=1e-5)
    assert np.allclose((a[found[0]] * b[found[1]]).sum(axis=1), found[2], atol=1e-5)


def _wide_ids(spark):
    """Ratings of users and titles whose ids need more than 32 bits."""
    rows = [(u + (1 << 33), i - (1 << 40), 1 + (u * i) % 5, 0) for u in range(30) for i in range(20) if (u + i) % 3]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating int, rate_time long")


def test_rating_model_is_evaluated_on_wide_ids(spark):
    row = ratings.als_evaluate(_wide_ids(spark)).first()
    assert row.train_rows + row.test_rows == 400 and math.isfinite(row.rmse)


def test_recommendations_name_wide_ids(spark):
    wide = _wide_ids(spark)
    found = ratings.als_recommend(ratings.als_model(wide)).cache()
    users, titles = ({r[0] for r in wide.select(c).collect()} for c in ("user_id", "item_id"))
    sides = {side: found.where(F.col("side") == side).collect() for side in ("user", "item")}
    assert {r.id for r in sides["user"]} == users and {r.other_id for r in sides["user"]} <= titles
    assert {r.id for r in sides["item"]} == titles and {r.other_id for r in sides["item"]} <= users
    assert len(sides["user"]) == 300 and len(sides["item"]) == 200


def test_published_titles_carry_wide_ids(spark):
    wide = _wide_ids(spark)
    titles = [r[0] for r in wide.select("item_id").distinct().collect()]
    names = spark.createDataFrame([(t, f"title {t}") for t in titles], "movie_id long, title string")
    published = ratings.als_publish(ratings.als_recommend(ratings.als_model(wide)), names).collect()
    assert len(published) == 150 and all(r.title == f"title {r.movie_id}" for r in published)


def test_serving_table_is_replaced_by_titles_of_wide_ids(spark, tmp_path):
    spark.range(3).write.mode("overwrite").parquet(output_dir(spark, "serving", "user_top_titles"))
    wide = _wide_ids(spark)
    wide.write.parquet(f"{tmp_path}/ratings.parquet")
    titles = wide.select(F.col("item_id").alias("movie_id")).distinct()
    titles.withColumn("title", F.concat(F.lit("title "), F.col("movie_id").cast("string"))).write.parquet(f"{tmp_path}/rating_items.parquet")
    served = ratings.run_als_publish(spark, str(tmp_path)).collect()
    assert sorted((r.user_id, r.rank) for r in served) == [(u + (1 << 33), k) for u in range(30) for k in range(1, 6)]
    assert all(r.title == f"title {r.movie_id}" for r in served)
