"""Quality rules: fixed floors for a text, then robust outliers among its peers.

Base rules reject texts with fewer than 50 words, or with more than half of their words
in three-word windows that come back.  The rest is judged by a vector of transformed
statistics.  For each source of a language, each language and all documents the
minimum-covariance-determinant estimate is found by concentration steps: start from medians
and quartiles, keep the three quarters of the vectors nearest to the centre, estimate mean
and covariance from them, repeat.  A source's estimate is drawn towards that of its language,
and a language's towards that of all documents, the more so the fewer vectors it has.  The
weight changes smoothly with their number, so no document goes unjudged and no size switches
to another rule.  A document far from the centre by Mahalanobis distance is rejected.

Equal vectors count once, so a large group of copies can't pull the estimate to itself,
and every variance has a floor, so ordinary variety is never an outlier.

NULL texts have no words and fail the base rules.  NULL languages and sources are groups of
their own.  Repeated rows get equal verdicts.  An empty table gives an empty result.  Extra
columns are ignored in reports and kept by ``keep_good``, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.arrays import let, position_bits, sorted_with_positions, total, window_hashes, words_of
from loomwork.llm.storage import stored, stored_table
from loomwork.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

#: Smallest standard deviation of each transformed statistic.
SPREAD_FLOORS = {"symbols": 0.03, "word_length": 0.12, "repeats": 0.15, "double_lines": 0.25}
NAMES = list(SPREAD_FLOORS)
CENTRES = [f"m_{i}" for i in range(len(NAMES))]
COVARIANCES = [f"c_{i}_{k}" for i in range(len(NAMES)) for k in range(i + 1)]
# Vectors at which a group's own estimate weighs as much as that of the wider group.
PRIOR_VECTORS = 100
# Parts that the rows of one group are dealt to.
SALTS = 16
KEPT_SHARE = 0.75
STEPS = 3
# Covariance of the nearest three quarters of a normal sample in 4 dimensions, against that of the whole.
CONSISTENCY = 1.0 / 0.61
# The chi-squared distribution with 4 degrees of freedom exceeds this once in a hundred million.
MAX_DISTANCE = 42.7


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))

    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, "")).cast("long")

    def repeated(words: Column) -> Column:
        """Words covered by three-word windows that are found twice or more."""
        def covered(ordered: Column, bits: Column) -> Column:
            def of(i: Column) -> Column:
                return F.call_function("shiftright", F.get(ordered, i), bits)

            again = F.filter(ordered, lambda x, i: F.coalesce(of(i) == of(i - 1), F.lit(False)) | F.coalesce(of(i) == of(i + 1), F.lit(False)))
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            at = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))
            return let(at, lambda p: total(F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))))

        windows = window_hashes(words, 3)
        return let(windows, lambda w: let(position_bits(w), lambda bits: let(sorted_with_positions(w, bits), lambda s: covered(s, bits))))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        without(SPACES).alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda l: (F.size(l) - F.size(F.array_distinct(l))).cast("long")).alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated(words).alias("n_repeat_words"),
    ))


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def _vector(s: Column) -> dict[str, Column]:
    """The statistics, transformed so that their spread doesn't depend on their size."""
    def share(part: Column, whole: Column) -> Column:
        return F.asin(F.sqrt(F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0))))

    return {
        "symbols": share(s["n_symbols"], s["word_chars"]),
        "word_length": F.ln((s["word_chars"] + 1) / (s["n_words"] + 1)),
        "repeats": share(s["n_repeat_words"], s["n_words"]),
        "double_lines": share(s["n_dup_lines"], s["n_lines"]),
    }


def _distance(vector: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance to the centre m_*, by forward substitution with the factor l_*_* of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = vector[name] - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * solved[k]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace the covariance c_i_k by its Cholesky factor, column by column."""
    n = len(NAMES)
    for k in range(n):
        for i in range(k, n):
            rest = F.col(f"c_{i}_{k}")
            for j in range(k):
                rest = rest - F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}")
            floor = SPREAD_FLOORS[NAMES[k]]
            estimates = estimates.withColumn(f"l_{i}_{k}", F.sqrt(F.greatest(rest, F.lit(floor * floor))) if i == k else rest / F.col(f"l_{k}_{k}"))
    return estimates.drop(*COVARIANCES)


def _levels() -> list[Column]:
    """Names of a document's groups, narrowest first: its source, its language, all documents."""
    nulls = {"ignoreNullFields": "false"}
    return [F.to_json(F.struct("lang", "source"), nulls), F.to_json(F.struct("lang"), nulls), F.lit("")]


def _salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def _for_all_salts(numbers: DataFrame) -> DataFrame:
    """The few numbers of each group, once for each part of its rows."""
    return stored_table(numbers).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _concentrated(points: DataFrame) -> DataFrame:
    """(peers, n, centre m_*, covariance c_*_*) of every group of ``points`` (peers, salt, statistics)."""
    n, columns = len(NAMES), {name: F.col(name) for name in NAMES}
    quartiles = points.groupBy("peers").agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in NAMES])
    estimates = quartiles.select(
        "peers", *[F.col(name)[1].alias(f"m_{i}") for i, name in enumerate(NAMES)],
        *[(F.pow((F.col(NAMES[i])[2] - F.col(NAMES[i])[0]) / 1.349, F.lit(2)) + SPREAD_FLOORS[NAMES[i]] ** 2 if i == k else F.lit(0.0)).alias(f"c_{i}_{k}")
          for i in range(n) for k in range(i + 1)],
    )
    for _ in range(STEPS):
        near = points.join(_for_all_salts(_factored(estimates)), ["peers", "salt"]).withColumn("distance", _distance(columns)).select(
            "peers", "salt", *NAMES, "distance")
        edge = near.groupBy("peers").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("edge"), F.count(F.lit(1)).alias("n"))
        moments = near.join(_for_all_salts(edge), ["peers", "salt"]).where("distance <= edge").groupBy("peers").agg(
            F.max("n").alias("n"), *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(NAMES)],
            *[F.covar_pop(NAMES[i], NAMES[k]).alias(f"p_{i}_{k}") for i in range(n) for k in range(i + 1)])
        estimates = moments.select("peers", "n", *CENTRES, *[
            (F.col(f"p_{i}_{k}") * CONSISTENCY + (SPREAD_FLOORS[NAMES[i]] ** 2 if i == k else 0.0)).alias(f"c_{i}_{k}")
            for i in range(n) for k in range(i + 1)])
    return stored_table(estimates)


def _drawn_to_wider(estimates: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, m_*, c_*_*) for ``groups`` (lang, source): own estimates, mixed with those of the wider groups.

    Languages differ by nature, so the mixture of a language with all documents is as wide as
    both together.  Sources of one language are held to its standard, so there the distance
    between the centres adds nothing."""
    numbers = [*CENTRES, *COVARIANCES]
    everyone = estimates.where("peers = ''").first()  # one row
    wide = {c: F.lit(everyone[c] if everyone else 0.0) for c in numbers}
    own = F.col("n") / (F.col("n") + PRIOR_VECTORS)

    def mixed(column: str, wider: Column) -> Column:
        return own * F.col(column) + (1 - own) * wider

    def apart(i: str) -> Column:
        return F.col(f"m_{i}") - wide[f"m_{i}"]

    languages = estimates.select(
        F.col("peers").alias("language"), *[mixed(c, wide[c]).alias(f"wide_{c}") for c in CENTRES],
        *[(mixed(c, wide[c]) + own * (1 - own) * apart(c[2]) * apart(c[4])).alias(f"wide_{c}") for c in COVARIANCES])
    source, language, _ = _levels()
    return (
        groups.withColumns({"peers": source, "language": language}).join(estimates, "peers").join(languages, "language")
        .select("lang", "source", *[mixed(c, F.col(f"wide_{c}")).alias(c) for c in numbers])
    )


def fit(statistics: DataFrame) -> DataFrame:
    """(lang, source, centre, factor) from rows with lang, source and stats."""
    vector = _vector(F.col("stats"))
    vectors = stored(statistics.where(~base_failed(F.col("stats"))).select(
        "lang", "source", *[F.round(c, 6).alias(n) for n, c in vector.items()]).distinct())
    members = vectors.select(F.explode(F.array(*_levels())).alias("peers"), *NAMES).distinct()
    estimates = _concentrated(stored(members.withColumn("salt", _salt(*NAMES))))
    groups = stored_table(vectors.select("lang", "source").distinct())
    return _for_all_salts(_factored(_drawn_to_wider(estimates, groups)))


def judge(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """``rows`` (lang, source, salt, stats and others) with base_failed and kept."""
    model = fitted.withColumnsRenamed({"lang": "_lang", "source": "_source", "salt": "_salt"})
    peers = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("salt") == F.col("_salt"))
    outlier = F.coalesce(_distance(_vector(F.col("stats"))) > MAX_DISTANCE, F.lit(False))
    return (
        rows.join(model, peers, "left").withColumn("base_failed", base_failed(F.col("stats")))
        # One condition, not two: a part that Spark could test before the join would compute the statistics again.
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~outlier)).drop(*model.columns)
    )


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per row: ``key``, its counts, whether the base rules reject it, and whether it is kept."""
    rows = stored(docs.select(
        F.col(key).alias("_key"), F.col(lang).alias("lang"), F.col(source).alias("source"), _salt(key).alias("salt"), text_statistics(F.col(text)).alias("stats")))
    return judge(rows, fit(rows)).select(
        F.col("_key").alias(key), "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", "kept")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.  The few numbers of each group travel to the texts, not the texts to them."""
    narrow = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), text_statistics(F.col(text)).alias("stats"))
    fitted = fit(stored(narrow))
    whole = docs.select(
        F.struct(*docs.columns).alias("_doc"), F.col(lang).alias("lang"), F.col(source).alias("source"), _salt(text).alias("salt"), text_statistics(F.col(text)).alias("stats"))
    return judge(whole, fitted).where("kept").select("_doc.*")


def run_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document."""
    return quality_report(read_table(spark, base, "documents"))
