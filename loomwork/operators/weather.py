"""Daily weather summaries (fixed-width) and the station list (quoted CSV).

Both arrive as (file_name, line) rows: ``*.op`` files hold one 138-column daily
record per line after an ``STN`` header; ``*.csv`` files hold the station list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.session import output_dir
from loomwork.sources.tables import read_table

# Fixed-width layout of a daily record: name -> (start, end), 0-based, end excluded.
NUMERIC_FIELDS = {
    "temp": (24, 30), "dewp": (35, 41), "slp": (46, 52), "stp": (57, 63), "visib": (68, 73), "wdsp": (78, 83),
    "mxspd": (88, 93), "gust": (95, 100), "max_temp": (102, 108), "min_temp": (110, 116), "prcp": (118, 123),
    "sndp": (125, 130),
}
COUNT_FIELDS = {
    "temp_count": (31, 33), "dewp_count": (42, 44), "slp_count": (53, 55), "stp_count": (64, 66),
    "visib_count": (74, 76), "wdsp_count": (84, 86),
}
FLAG_FIELDS = {"max_flag": (108, 109), "min_flag": (116, 117), "prcp_flag": (123, 124)}
EVENT_FLAGS = ["fog", "rain", "snow", "hail", "thunder", "tornado"]  # characters 132..137
RECORD_WIDTH = 138
MISSING_TEMP = 9999.9
FREEZING = 32

STATION_FIELDS = ["usaf", "wban", "name", "country", "state", "icao", "lat", "lon", "elevation", "begin", "end"]

RECORD_COLUMNS = [
    "station_id", "year", "yearmonth", "day", "temp", "temp_count", "dewp", "dewp_count", "slp", "slp_count",
    "stp", "stp_count", "visib", "visib_count", "wdsp", "wdsp_count", "mxspd", "gust", "max_temp", "max_flag",
    "min_temp", "min_flag", "prcp", "prcp_flag", "sndp", *EVENT_FLAGS,
]


def _cut(line: Column, start: int, end: int) -> Column:
    return F.substring(line, start + 1, end - start)


def parse_weather_records(files: DataFrame) -> DataFrame:
    """Typed daily records of the ``.op`` files; headers and short lines skipped, repeats kept."""
    line = F.col("line")
    rows = files.filter(
        F.col("file_name").endswith(".op") & ~line.startswith("STN") & (F.length(line) >= RECORD_WIDTH)
    )
    cols = {
        "station_id": F.concat(_cut(line, 0, 6), F.lit("-"), _cut(line, 7, 12)),
        "year": _cut(line, 14, 18),
        "yearmonth": _cut(line, 14, 20),
        "day": _cut(line, 14, 22),
    }
    cols.update({k: F.trim(_cut(line, *v)).try_cast("double") for k, v in NUMERIC_FIELDS.items()})
    cols.update({k: F.trim(_cut(line, *v)).try_cast("int") for k, v in COUNT_FIELDS.items()})
    cols.update({k: F.trim(_cut(line, *v)) for k, v in FLAG_FIELDS.items()})
    cols.update({k: _cut(line, 132 + i, 133 + i) != "0" for i, k in enumerate(EVENT_FLAGS)})
    return rows.select(*[cols[c].alias(c) for c in RECORD_COLUMNS])


def _field_count(line: Column) -> Column:
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_stations(files: DataFrame) -> DataFrame:
    """One row per distinct station line of the ``.csv`` files (quoted fields may hold commas)."""
    schema = ", ".join(f"{c} STRING" for c in STATION_FIELDS)
    lines = files.filter(F.col("file_name").endswith(".csv")).select("line").distinct()
    lines = lines.filter(_field_count(F.col("line")) == len(STATION_FIELDS))
    p = lines.select(F.from_csv("line", schema, {"quote": '"', "escape": '"'}).alias("s")).select("s.*")
    p = p.filter(F.coalesce(F.col("usaf"), F.lit("")) != "USAF")

    def nz(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return p.select(
        F.concat(F.coalesce(F.col("usaf"), F.lit("")), F.lit("-"), F.coalesce(F.col("wban"), F.lit(""))).alias("station_id"),
        nz("name").alias("name"), nz("country").alias("country"), nz("state").alias("state"), nz("icao").alias("icao"),
        nz("lat").try_cast("double").alias("lat"), nz("lon").try_cast("double").alias("lon"),
        nz("elevation").try_cast("double").alias("elevation"),
        nz("begin").alias("begin"), nz("end").alias("end"),
    )


def join_records_stations(records: DataFrame, stations: DataFrame) -> DataFrame:
    return records.join(stations.select("station_id", "name"), "station_id")


def yearly_max(joined: DataFrame) -> DataFrame:
    """Each year's highest mean temperature (missing code ignored); ties: smallest station, earliest day."""
    ok = joined.filter(F.col("temp").isNotNull() & (F.col("temp") != MISSING_TEMP))
    best = ok.groupBy("year").agg(
        F.min(F.struct((-F.col("temp")).alias("t"), "station_id", "day", "name")).alias("_b")
    )
    return best.select(
        "year", (-F.col("_b.t")).alias("max_temp"), F.col("_b.station_id").alias("station_id"),
        F.col("_b.name").alias("name"), F.col("_b.day").alias("day"),
    )


def weather_spells(records: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days and of days with frost per station, and how many such runs there are.

    A day counts if all its records do; records without a value don't.  Within a run, day number less rank stays
    the same.  Windows hold one row per day of a station, however many records there are."""
    day = F.try_to_date("day", "yyyyMMdd")
    days = records.select("station_id", day.alias("day"), (F.col("prcp") == 0).alias("dry"), (F.col("min_temp") < FREEZING).alias("frost"))
    days = days.where("day IS NOT NULL").groupBy("station_id", "day").agg(*[F.bool_and(F.coalesce(k, F.lit(False))).alias(k) for k in ("dry", "frost")])
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("holds")) for k in ("dry", "frost")]))
    held = days.select("station_id", "day", kinds.alias("_k")).where("_k.holds").select("station_id", "_k.kind", "day")
    rank = F.row_number().over(Window.partitionBy("station_id", "kind").orderBy("day"))
    runs = held.withColumn("_run", F.date_sub("day", rank)).groupBy("station_id", "kind", "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"))
    # Of equally long runs the first has the smallest struct.
    longest = F.min(F.struct(-F.col("days"), "start_day", "end_day", "days")).alias("_l")
    return runs.groupBy("station_id", "kind").agg(longest, F.count(F.lit(1)).alias("spells")).select(
        "station_id", "kind", "_l.start_day", "_l.end_day", "_l.days", "spells")


def pack_files(files: DataFrame) -> DataFrame:
    """One (path, content, lines) record per small file; header lines first, the rest in text order."""
    header = F.col("line").startswith("STN") | F.col("line").startswith('"USAF"')
    keyed = files.select("file_name", F.struct(F.when(header, 0).otherwise(1).alias("h"), F.col("line").alias("l")).alias("e"))
    g = keyed.groupBy("file_name").agg(F.array_sort(F.collect_list("e")).alias("_e"))
    return g.select(
        F.col("file_name").alias("path"),
        F.array_join(F.transform("_e", lambda e: e["l"]), "\n").alias("content"),
        F.size("_e").cast("long").alias("lines"),
    )


# ------------------------------------------------------------ query wrappers


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ncdc_files")


def run_weather_records(spark: SparkSession, base: str) -> DataFrame:
    return parse_weather_records(_files(spark, base))


def run_weather_stations(spark: SparkSession, base: str) -> DataFrame:
    return parse_stations(_files(spark, base))


def run_weather_yearly_max(spark: SparkSession, base: str) -> DataFrame:
    files = _files(spark, base)
    joined = join_records_stations(parse_weather_records(files), parse_stations(files))
    path = output_dir(spark, "weather", "records_by_year")
    joined.write.mode("overwrite").partitionBy("year").parquet(path)
    # The year folders hold digits; reading with the written schema keeps the year a string.
    return yearly_max(spark.read.schema(joined.schema).parquet(path))


def run_weather_spells(spark: SparkSession, base: str) -> DataFrame:
    return weather_spells(parse_weather_records(_files(spark, base)))


def run_compact_files(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    path = output_dir(spark, "weather", "packed")
    pack_files(_files(spark, base)).repartition(n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
