"""Catalogue, weather and season parsers on small hand-made lines."""

import math

from pyspark.sql import functions as F

from loomwork.operators import catalogue, seasons, weather

# Invented film detail records for the test: a region-less date, a repeated region,
# year '-', a truncated cast list, Unicode spaces around the name, a short line.
MOVIE_LINES = [
    "1\t Alpha 　\t2010\tDir A / Dir B\tW1\tS1 / S2 / more...\tdrama / war\tNa\tLa\t100\t"
    "2010-01-02(Aldoria) / 2010-01-05 / 2010-02-01(Aldoria)\t500\t7.5\t  Long text.",
    "2\tBeta\t-\t\t\t\tdrama\t\t\t\t\t0\t0.0\tx",
    "3\tGamma\t2010\tD\tW\tS\tcomedy / drama / drama\tNa\tLa\t0\t2010-03-03(Brevia)\t90\t8.0\ty",
    "x\tBad id\t2010\tD\tW\tS\tdrama\tNa\tLa\t90\t\t1\t1.0\tz",
    "4\tShort\t2010",
]


def test_movie_parse(spark):
    df = spark.createDataFrame([(x,) for x in MOVIE_LINES + MOVIE_LINES[:1]], "line string")
    m = {r.movie_id: r for r in catalogue.parse_movies(df).collect()}
    assert sorted(m) == [1, 2, 3]
    a = m[1]
    assert a.name == "Alpha" and a.stars == ["S1", "S2"] and a.directors == ["Dir A", "Dir B"]
    assert a.release_dates == {"Aldoria": "2010-02-01", "-": "2010-01-05"}
    assert a.summary == "Long text." and a.showtime == 100 and a.comment_score == 7.5
    b = m[2]
    assert b.year is None and b.directors == [] and b.showtime is None and b.release_dates == {}


def test_title_search_and_counts(spark):
    movies = catalogue.parse_movies(spark.createDataFrame([(x,) for x in MOVIE_LINES], "line string"))
    hits = catalogue.title_search(movies, ["drama"], "Aldoria", 7.0).collect()
    assert [(r.movie_id, r.rank) for r in hits] == [(1, 1)] and math.isclose(hits[0].cpm, 5.0)
    counts = {(r.year, r.category): (r.titles, r.rank) for r in catalogue.category_counts(movies).collect()}
    assert counts[(None, "drama")] == (3, 1) and counts[(2010, "drama")] == (2, 1)
    links = spark.createDataFrame(
        [("https://h.test/subject/1/",), ("https://h.test/subject/3",), ("https://h.test/tag/drama/",), ("",)], "url string"
    )
    assert sorted(r.movie_id for r in catalogue.link_ids(links).collect()) == [1, 3]
    top = catalogue.top_titles(movies, catalogue.link_ids(links), 2010, 10).collect()
    assert [(r.rank, r.movie_id) for r in top] == [(1, 3), (2, 1)]


def _op_line(stn, wban, day, temp, flags="010000", max_flag="*"):
    line = list(" " * 138)

    def put(start, text):
        line[start:start + len(text)] = list(text)

    put(0, stn)
    put(7, wban)
    put(14, day)
    put(24, f"{temp:6.1f}")
    put(31, "24")
    put(102, "  99.1")
    put(108, max_flag)
    put(118, " 0.10")
    put(123, "G")
    put(132, flags)
    return "".join(line)


def test_weather_records_and_stations(spark):
    rows = [
        ("010010-99999-2020.op", "STN--- WBAN   YEARMODA    TEMP"),
        ("010010-99999-2020.op", _op_line("010010", "99999", "20200101", 31.5)),
        ("010010-99999-2020.op", _op_line("010010", "99999", "20200102", 9999.9)),
        ("010010-99999-2020.op", "too short"),
        ("isd-history-00.csv", '"USAF","WBAN","STATION NAME","CTRY","STATE","ICAO","LAT","LON","ELEV(M)","BEGIN","END"'),
        ("isd-history-00.csv", '"010010","99999","NORTH, CAPE","NO","","ENJA","+70.933","-008.667","+0009.0","19310101","20241231"'),
        ("isd-history-00.csv", '"010010","99999","NORTH, CAPE","NO","","ENJA","+70.933","-008.667","+0009.0","19310101","20241231"'),
        ("isd-history-00.csv", '"010020","99999","SHORT"'),
    ]
    files = spark.createDataFrame(rows, "file_name string, line string")
    rec = weather.parse_weather_records(files).collect()
    assert len(rec) == 2 and rec[0].station_id == "010010-99999" and rec[0].temp_count == 24
    assert rec[0].rain and not rec[0].fog and rec[0].max_flag == "*" and rec[0].prcp_flag == "G"
    st = weather.parse_stations(files).collect()
    assert len(st) == 1 and st[0].name == "NORTH, CAPE" and st[0].state is None and st[0].lat == 70.933
    best = weather.yearly_max(weather.join_records_stations(weather.parse_weather_records(files), weather.parse_stations(files)))
    assert [(r.year, r.max_temp, r.day) for r in best.collect()] == [("2020", 31.5, "20200101")]
    packed = weather.pack_files(files).filter(F.col("path") == "isd-history-00.csv").first()
    assert packed.lines == 4 and packed.content.startswith('"USAF"')


HEADER = "Rk,Player,Pos,Age,Tm,G,GS,MP,FG,FGA,FG%,3P,3PA,3P%,2P,2PA,2P%,eFG%,FT,FTA,FT%,ORB,DRB,TRB,AST,STL,BLK,TOV,PF,PTS"


def _season_line(rk, player, age, tm, pts, fg_pct=".500", fga="10", ft_pct=".800", fta="4", tov="2"):
    stats = ["50", "", "30", "5", fga, fg_pct, "1", "3", ".333", "4", "7", ".571", ".550", "3", fta, ft_pct,
             "1", "4", "5", "3", "1", "0", tov, "2", pts]
    return ",".join([str(rk), player, "G", str(age), tm] + stats)


def test_season_cleaning_and_scores(spark):
    f1, f2 = "league00_1971_per_game.csv", "league00_1972_per_game.csv"
    # Invented season lines for the test.
    rows = [
        (f1, ""), (f1, HEADER),
        (f1, _season_line(1, "Ann Star*", 22, "AAA", "20.0", fga="12")),
        (f1, _season_line(2, "Bob Two", 25, "TOT", "10.0")),
        (f1, _season_line(2, "Bob Two", 25, "AAA", "12.0", fta="6")),
        (f1, _season_line(2, "Bob Two", 25, "BBB", "8.0", tov="3")),
        (f1, _season_line("x", "Bad Row", 25, "BBB", "8.0")),
        (f1, "1,short,row"),
        (f2, _season_line(1, "Ann Star", 23, "AAA", "25.0")),
        (f2, _season_line(2, "Solo One", 30, "CCC", "5.0")),
    ]
    stats = seasons.clean_season_stats(spark.createDataFrame(rows, "file_name string, line string"))
    assert stats.count() == 6
    ann = stats.filter(F.col("player") == "Ann Star").orderBy("year").collect()
    assert [r.year for r in ann] == [1971, 1972] and ann[0].gs == 0.0 and ann[0].fg_pct == 0.5
    top = seasons.top_k_per_season(stats, 1).collect()
    assert {(r.year, r.player) for r in top} == {(1971, "Ann Star"), (1972, "Ann Star")}
    pdf = stats.toPandas()
    scores = seasons.composite_scores(stats).toPandas()
    y = pdf[pdf.year == 1971]
    z = (y.pts - y.pts.mean()) / y.pts.std(ddof=1)
    got = scores[scores.year == 1971].sort_values(["player", "tm"]).z_pts.to_numpy()
    want = z.to_numpy()[y.sort_values(["player", "tm"]).index.map(list(y.index).index)]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want))
    tov = scores[scores.year == 1971].sort_values(["player", "tm"]).z_tov.to_numpy()
    ztov = -((y.tov - y.tov.mean()) / y.tov.std(ddof=1)).to_numpy()[y.sort_values(["player", "tm"]).index.map(list(y.index).index)]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(tov, ztov))
    assert (scores.n_pts.abs().max()) <= 1.0 + 1e-12
    assert scores[scores.year == 1972].z_stl.isna().all()
    trends = seasons.score_trends(seasons.composite_scores(stats, keep=["age"])).collect()
    exp0 = [r for r in trends if r.axis == "experience" and r.axis_value == 0][0]
    assert exp0.rows == 3


def test_spells_are_runs_of_days_that_all_qualify(spark):
    # Invented records: (station, day, rain, lowest temperature).
    rows = [("a", "20191230", 0.0, 40.0), ("a", "20191231", 0.0, 31.9), ("a", "20200101", 0.0, 32.0), ("a", "20200102", 0.1, 20.0),
            ("a", "20200103", 0.0, 9999.9), ("a", "20200105", 0.0, None), ("a", "20200106", 0.0, 50.0), ("a", "20200107", 0.0, 50.0),
            ("a", "20200106", 0.0, 50.0), ("a", "20200107", 99.99, 50.0), ("a", "20200231", 0.0, 0.0), ("b", "20200101", None, 50.0)]
    found = weather.weather_spells(spark.createDataFrame(rows, "station_id string, day string, prcp double, min_temp double")).collect()
    assert sorted((r.station_id, r.kind, str(r.start_day), str(r.end_day), r.days, r.spells) for r in found) == [
        ("a", "dry", "2019-12-30", "2020-01-01", 3, 3), ("a", "frost", "2019-12-31", "2019-12-31", 1, 2)]
