"""Finding personal data by shape and by context, on built-in expressions.

Shapes come first: e-mail addresses, IPv4 addresses, card numbers with a valid check
digit and international phone numbers.  These sure finds are the seeds of a bootstrap.
Identifiers often follow a label, as in ``phone: ...`` or ``card = ...``.  All labelled
values of the corpus form a graph of labels and values.  In every round a label is scored for
each kind by the known values behind it, against those that don't even have the form of the
kind.  Values of the right form behind a trusted label become known themselves, as sure as the
label is, and so lead to further labels in the next round.  Values that no base shape
recognises, such as a phone number without its country code or an IPv6 address, are added if
their label is trusted in the end.

Labels need several distinct seeds, so copies of one document can't raise a label.
NULL texts count as empty.  Rows with equal keys and texts get equal finds.  An empty table gives
an empty result.  Extra columns are kept by ``mask`` and ignored elsewhere.  Offsets count
code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.arrays import let
from loomwork.llm.storage import stored, stored_table
from loomwork.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Loops are possessive where nothing can follow that would need a step back, so long runs stay
# linear.  A match may begin where the last one ended or where its first run begins.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Runs of fewer than 14 digits are no card numbers.
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# A label, its mark, and its value: a run of digits and separators, or anything up to white space.
LABEL = r"(?<![\p{L}\p{N}])(\p{L}{2,24})\x20?[:=#]\x20?[\"'(<]?"
VALUE = r"(\+?[0-9](?:[\x20().-]{0,2}[0-9])++|[^\s,;\"'<>]++)"

MIN_SEEDS = 5
MIN_TRUST = 0.7
ROUNDS = 3
# Forms of identifiers that the shapes miss, for each kind: looser, as a label vouches for them.
FORMS = (
    r"^[^@]+@[^@]+$", r"^(?:[0-9]+(?:\.[0-9]+){3}|[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})$",
    r"^[0-9](?:[\x20.-]*[0-9]){11,18}$", r"^\+?[0-9](?:[\x20().-]*[0-9]){5,14}$",
)
# Matches whose places are summed up in one go; arrays that grow stay this short.
BLOCK = 128


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of the leftmost matches that don't overlap.  Each search starts where the last match
    ended and nowhere else, so the text behind the last match is read once."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
    bare = pattern.replace(r"\G|", "^|")

    def ends(lengths: Column, start: Column) -> Column:
        """Running sums of some lengths, from ``start``."""
        none = F.array().cast("array<int>")
        return F.aggregate(lengths, F.struct(start.alias("at"), none.alias("ends")), lambda state, size: let(
            state["at"] + size, lambda end: F.struct(end.alias("at"), F.concat(state["ends"], F.array(end)).alias("ends"))))["ends"]

    def place(pieces: Column) -> Column:
        """Every piece is the gap since the last match and then the match, so ends are running sums: first of whole blocks, then within each."""
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")), lambda i: F.transform(
            F.slice(pieces, i * BLOCK + 1, F.lit(BLOCK)), lambda piece: F.char_length(piece)))

        def within(blocks: Column) -> Column:
            sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
            return F.flatten(F.zip_with(blocks, F.zip_with(ends(sums, F.lit(0)), sums, lambda end, size: end - size), ends))

        return F.zip_with(pieces, let(blocks, within), lambda piece, end: let(F.regexp_extract(piece, bare, 0), lambda value: F.struct(
            (end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value"))))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(pieces, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit is doubled, less 9 if that has two digits; the sum ends in 0."""
    def worth(d: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    numbers = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda c, i: worth(c.cast("int"), i))
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x) % 10 == 0


def base_spans(text: Column) -> Column:
    """Array of (start, kind, end), kind counting in the order of KINDS; sorted."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    digit = text.rlike("[0-9]")
    found = [
        F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL)).otherwise(none),
        F.when(digit, F.filter(_matches(text, IP), lambda m: m["value"].rlike(IP_PARTS))).otherwise(none),
        F.when(digit, F.filter(_matches(text, CARD), lambda m: let(_digits(m["value"]), lambda d: F.when(
            F.char_length(d).between(14, 19), _passes_luhn(d)).otherwise(False)))).otherwise(none),
        F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, PHONE), lambda m: F.char_length(_digits(m["value"])).between(10, 15))).otherwise(none),
    ]

    def of_kind(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return F.sort_array(F.concat(*[of_kind(spans, k) for k, spans in enumerate(found)]))


def labelled_values(text: Column) -> Column:
    """Array of (label, value, start, end) of all values that follow a label; labels in lower case."""
    def parts(m: Column) -> Column:
        value = F.regexp_extract(m["value"], f"^{LABEL}{VALUE}", 2)
        clean = F.regexp_replace(value, r"[.!?:)\]]+$", "")
        start = m["end"] - F.char_length(value)
        return F.struct(
            F.lower(F.regexp_extract(m["value"], f"^{LABEL}", 1)).alias("label"), clean.alias("value"),
            start.alias("start"), (start + F.char_length(clean)).alias("end"))

    marked = text.rlike(r"\p{L}\x20?[:=#]")
    none = F.array().cast("array<struct<label:string,value:string,start:int,end:int>>")
    return F.when(marked, F.transform(_matches(text, LABEL + VALUE), parts)).otherwise(none)


def _has_form(value: Column, kind: Column) -> Column:
    """Whether ``value`` has the looser form of ``kind``."""
    fits = F.lit(False)
    for k, form in enumerate(FORMS):
        fits = F.when(kind == k, value.rlike(form)).otherwise(fits)
    return fits


def _trusted_labels(values: DataFrame) -> DataFrame:
    """(label, kind) of the labels that are trusted after some rounds over the graph of labels and values.

    ``values`` has distinct (label, value, kind); kind is NULL where no shape recognises the value."""
    links = values.select("label", "value", F.explode(F.array(*[F.lit(k) for k in range(len(KINDS))])).alias("kind")).distinct()
    links = stored(links.withColumn("fits", _has_form(F.col("value"), F.col("kind"))))
    seeds = values.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    known, fitting = seeds, links.where("fits").select("label", "value", "kind")
    misfits = stored(links.where("NOT fits").join(seeds, ["value", "kind"], "left_anti").groupBy("label", "kind").agg(F.count(F.lit(1)).alias("misfits")))
    for _ in range(ROUNDS):
        support = links.join(known, ["value", "kind"]).groupBy("label", "kind").agg(F.sum("score").alias("support")).where(F.col("support") >= MIN_SEEDS)
        trust = F.col("support") / (F.col("support") + F.coalesce("misfits", F.lit(0)))
        trusted = stored_table(support.join(misfits, ["label", "kind"], "left").select("label", "kind", trust.alias("trust")).where(F.col("trust") >= MIN_TRUST))
        reached = fitting.join(trusted, ["label", "kind"]).select("value", "kind", F.col("trust").alias("score"))
        known = stored(seeds.union(reached).groupBy("value", "kind").agg(F.max("score").alias("score")))
    return trusted.groupBy("label").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, _hash of its text, and its sorted spans (start, kind, end): base, found by shape, and added, found by context."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("_key"), F.xxhash64(value).alias("_hash"), base_spans(value).alias("base"), labelled_values(value).alias("labelled")))
    each = rows.where(F.size("labelled") > 0).select("_key", "_hash", "base", F.explode("labelled").alias("v")).select("_key", "_hash", "base", "v.*")

    def touches(s: Column) -> Column:
        return (s["start"] < F.col("end")) & (s["end"] > F.col("start"))

    each = each.withColumn("kind", F.get(F.filter("base", touches), F.lit(0))["kind"])
    trusted = _trusted_labels(each.select("label", "value", "kind").distinct())
    new = each.where("kind IS NULL").drop("kind").join(stored_table(trusted), "label").where(_has_form(F.col("value"), F.col("kind")))
    added = new.groupBy("_key", "_hash").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    added = added.withColumnsRenamed({"_key": "_k", "_hash": "_h"})
    none = F.array().cast(rows.schema["base"].dataType)
    return rows.join(stored_table(added), F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")), "left").select(
        F.col("_key").alias(key), "_hash", "base", F.coalesce("added", none).alias("added"))


def _written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def span_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: how many spans of each kind the shapes give, a digest of those, and all spans written out."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_spans(docs, key, text).select(
        key, *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.sort_array(F.concat("base", "added"))).alias("spans"))


def mask(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, as in [EMAIL]; of spans that overlap, the first counts.
    NULL texts stay NULL."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    found = find_spans(docs, key, text).where(F.size("base") + F.size("added") > 0).select(
        F.col(key).alias("_k"), F.col("_hash").alias("_h"), F.sort_array(F.concat("base", "added")).alias("_spans")).distinct()

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(F.concat(state["out"], gap, F.get(names, s["kind"])).alias("out"), s["end"].alias("at"))).otherwise(state)

    masked = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda state: F.concat(
        state["out"], F.substr(text, state["at"] + 1, F.char_length(text))))
    same = F.col(key).eqNullSafe(F.col("_k")) & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("_h"))
    return docs.join(stored_table(found), same, "left").withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)


def run_span_report(spark: SparkSession, base: str) -> DataFrame:
    """Find personal data in every document."""
    return span_report(read_table(spark, base, "documents"))
