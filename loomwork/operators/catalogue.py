"""Film catalogue: parse crawled detail records and links, and query the titles.

Detail lines carry 14 tab-separated fields: id, name, year (or '-'), directors,
writers, stars, categories, nations, languages (lists joined by ' / '), running
time, release dates ('date(Region)' items joined by ' / '), comment count,
comment score and summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.ranking import global_row_number
from loomwork.functions.text import unicode_trim
from loomwork.operators.graph import connected_components
from loomwork.session import output_dir, work_dir
from loomwork.sources.tables import read_table

LIST_FIELDS = ["directors", "writers", "stars", "categories", "nations", "languages"]
TRUNCATION_MARK = "more..."
NO_REGION = "-"


def _split_list(c: Column) -> Column:
    items = F.transform(F.split(c, " / ", -1), lambda x: unicode_trim(x))
    return F.filter(items, lambda x: (x != "") & (x != TRUNCATION_MARK))


def _release_map(c: Column) -> Column:
    items = F.filter(F.transform(F.split(c, " / ", -1), lambda x: unicode_trim(x)), lambda x: x != "")
    pattern = r"^(.*?)\((.*)\)$"
    entries = F.transform(
        items,
        lambda x: F.when(
            x.rlike(pattern),
            F.struct(F.trim(F.regexp_extract(x, pattern, 2)).alias("k"), F.trim(F.regexp_extract(x, pattern, 1)).alias("v")),
        ).otherwise(F.struct(F.lit(NO_REGION).alias("k"), x.alias("v"))),
    )
    # For a repeated region the last item wins: keep an entry only if no later one has its key.
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda o: o["k"] == e["k"]),
    )
    return F.map_from_entries(last_wins)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Typed titles from detail lines; malformed lines dropped, identical lines read once."""
    f = F.split(F.col("line"), "\t", -1)
    parsed = lines.select("line").distinct().withColumn("_f", f).filter(F.size("_f") == 14)
    parsed = parsed.filter(F.get(F.col("_f"), 0).rlike(r"^[+-]?[0-9]+$"))

    def g(i: int) -> Column:
        return F.get(F.col("_f"), i)

    return parsed.select(
        g(0).try_cast("bigint").alias("movie_id"),
        unicode_trim(g(1)).alias("name"),
        F.trim(g(2)).try_cast("int").alias("year"),
        *[_split_list(g(3 + k)).alias(name) for k, name in enumerate(LIST_FIELDS)],
        F.trim(g(9)).try_cast("int").alias("showtime"),
        _release_map(g(10)).alias("release_dates"),
        F.trim(g(11)).try_cast("int").alias("comment_num"),
        F.trim(g(12)).try_cast("double").alias("comment_score"),
        unicode_trim(g(13)).alias("summary"),
    )


def link_ids(urls: DataFrame) -> DataFrame:
    """Movie ids of links shaped https://host/subject/<digits>[/]."""
    parts = F.split(F.col("url"), "/", -1)
    ok = (F.get(parts, 3) == "subject") & F.get(parts, 4).rlike(r"^[0-9]+$")
    return urls.select("url").distinct().filter(F.coalesce(ok, F.lit(False))).select(
        "url", F.get(parts, 4).try_cast("bigint").alias("movie_id")
    )


def top_titles(movies: DataFrame, links: DataFrame, year: int = 2010, k: int = 10) -> DataFrame:
    """A year's k best-scored titles that have a crawled link."""
    linked = movies.filter(F.col("year") == year).join(links.select("movie_id").distinct(), "movie_id", "left_semi")
    order = [F.col("comment_score").desc_nulls_last(), F.col("comment_num").desc_nulls_last(), F.col("movie_id").asc()]
    top = linked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movie_id", "name", "comment_score", "comment_num",
    )


def category_counts(movies: DataFrame, k: int = 10) -> DataFrame:
    """Titles per category overall (year NULL) and per (year, category); the top k in each year."""
    ex = movies.select("movie_id", "year", F.explode(F.array_distinct("categories")).alias("category"))
    overall = ex.groupBy("category").agg(F.count_distinct("movie_id").alias("titles")).select(
        F.lit(None).cast("int").alias("year"), "category", "titles"
    )
    yearly = ex.filter(F.col("year").isNotNull()).groupBy("year", "category").agg(
        F.count_distinct("movie_id").alias("titles")
    )
    both = overall.unionByName(yearly)
    w = Window.partitionBy("year").orderBy(F.col("titles").desc(), F.col("category").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def title_search(movies: DataFrame, categories: list[str], region: str, min_score: float) -> DataFrame:
    """Titles in every listed category, released in ``region``, scored at least ``min_score``;
    ranked by comments per minute (NULLs last), then id."""
    cond = F.map_contains_key("release_dates", region) & (F.col("comment_score") >= min_score)
    for c in categories:
        cond = cond & F.array_contains("categories", c)
    hits = movies.filter(cond).select(
        "movie_id", "name", "comment_score",
        F.try_divide(F.col("comment_num").cast("double"), F.col("showtime").cast("double")).alias("cpm"),
    )
    ranked = global_row_number(hits, [F.col("cpm").desc_nulls_last(), F.col("movie_id").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def collaboration_groups(movies: DataFrame) -> DataFrame:
    """Every person of a title, with the group of all people they are linked to through shared titles, directly or
    through others, and the number of their titles.  The group is named by its smallest name.

    People hang on the first name of each title, so a large cast adds one link per person."""
    credits = movies.select("movie_id", F.explode(F.array_distinct(F.concat("directors", "writers", "stars"))).alias("person")).distinct()
    work_dir(movies.sparkSession)
    credits = credits.checkpoint()  # read again for the links and the counts
    first = credits.groupBy("movie_id").agg(F.min("person").alias("b"))
    links = credits.join(first, "movie_id").select(F.col("person").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("person"), F.col("root").alias("group_id"))
    people = credits.groupBy("person").agg(F.count(F.lit(1)).alias("titles")).join(groups, "person")
    sizes = people.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "group_id").select("person", "group_id", "group_size", "titles")


def export_lines(counts: DataFrame) -> DataFrame:
    """Tab-separated text lines of category counts; a NULL year is written as \\N."""
    return counts.select(
        F.concat_ws(
            "\t",
            F.coalesce(F.col("year").cast("string"), F.lit("\\N")),
            F.col("category"),
            F.col("titles").cast("string"),
            F.col("rank").cast("string"),
        ).alias("line")
    )


# ------------------------------------------------------------ query wrappers


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return parse_movies(read_table(spark, base, "movie_details"))


def run_movie_etl(spark: SparkSession, base: str) -> DataFrame:
    path = output_dir(spark, "catalogue", "movies")
    movies = _movies(spark, base)
    movies.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    cols = ["movie_id", "name", "year", *LIST_FIELDS, "showtime", "release_dates", "comment_num", "comment_score", "summary"]
    return spark.read.schema(movies.schema).parquet(path).select(*cols)


def run_link_ids(spark: SparkSession, base: str) -> DataFrame:
    return link_ids(read_table(spark, base, "movie_links"))


def run_top_titles(spark: SparkSession, base: str, year: int = 2010, k: int = 10) -> DataFrame:
    return top_titles(_movies(spark, base), link_ids(read_table(spark, base, "movie_links")), year, k)


def run_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return category_counts(_movies(spark, base))


def run_title_search(spark: SparkSession, base: str, categories: list[str] | None = None,
                     region: str = "Aldoria", min_score: float = 7.0) -> DataFrame:
    return title_search(_movies(spark, base), categories or ["drama"], region, min_score)


def run_collaboration_groups(spark: SparkSession, base: str) -> DataFrame:
    return collaboration_groups(_movies(spark, base))


def run_export_directory(spark: SparkSession, base: str) -> DataFrame:
    path = output_dir(spark, "catalogue", "category_counts_tsv")
    export_lines(category_counts(_movies(spark, base))).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))
