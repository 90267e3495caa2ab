"""Document fingerprints that notice the order of a text: order MinHash on built-in expressions.

A text's k-mers are its runs of three words; a run without white space counts as a word
for every 12 characters, so texts without spaces have k-mers too.  Repeats of a k-mer are numbered,
which makes every numbered k-mer unique.  Their hashes deal them into 64 bins, and each
bin keeps its two smallest.  The two stay in text order and are hashed as a pair, so a
bin agrees between two texts only if both hold the same minimal k-mers in the same order.

The likeness of two fingerprints is estimated from the share r of agreeing bins.  Both
k-mers of a bin must be common, so j = sqrt(r) estimates the Jaccard likeness of the k-mers, and
2j / (1 + j) the share of each text that the other holds.

NULL texts count as empty.  Texts without words have an empty fingerprint, and two empty
fingerprints are alike (1).  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.llm.arrays import let, window_hashes
from loomwork.sources.tables import read_table

KMER_WORDS = 3
TOKEN_PATTERN = r"[^\x20\x09-\x0D]{1,12}"
BIN_BITS = 6
# Low bits of a packed number that hold a position in the text; later positions start anew.
POSITION_BITS = 24
# Stretches of neighbouring documents for each shuffle partition.
STRETCHES_PER_PARTITION = 8


def signature(text: Column) -> Column:
    """Array of one number for each bin in use: the bin in the high bits, 24 bits of the hash of its ordered pair below."""
    mask = (1 << POSITION_BITS) - 1

    def kmers(tokens: Column) -> Column:
        whole = F.array(F.xxhash64(F.concat_ws(" ", tokens)))
        short = F.when(F.size(tokens) > 0, whole).otherwise(F.slice(whole, 1, 0))
        return F.when(F.size(tokens) >= KMER_WORDS, window_hashes(tokens, KMER_WORDS)).otherwise(short)

    def numbered(ordered: Column) -> Column:
        """Hashes of (k-mer, how many equal ones stand before it), again with positions."""
        def high(i: Column) -> Column:
            return F.shiftright(F.get(ordered, i), POSITION_BITS)

        steps = F.array(*[F.lit(1 << b) for b in reversed(range(POSITION_BITS))])

        def earlier(i: Column) -> Column:
            """Equal hashes stand together, so their number is found by halving steps back."""
            found = F.aggregate(steps, F.lit(0), lambda n, step: F.when(high(i - n - step) == high(i), n + step).otherwise(n))
            return F.when(high(i - 1) == high(i), found).otherwise(0)

        return F.sort_array(F.transform(ordered, lambda x, i: F.shiftleft(
            F.xxhash64(F.shiftright(x, POSITION_BITS), earlier(i)), POSITION_BITS).bitwiseOR(x.bitwiseAND(F.lit(mask)))))

    def pairs(ordered: Column) -> Column:
        def bin_of(x: Column) -> Column:
            return F.shiftrightunsigned(x, 64 - BIN_BITS)

        def pair(x: Column, i: Column) -> Column:
            """NULL unless ``x`` is the smallest of its bin."""
            second = F.get(ordered, i + 1)
            second = F.when(bin_of(second) == bin_of(x), second)
            a, b = F.shiftright(x, POSITION_BITS), F.shiftright(second, POSITION_BITS)
            swap = second.bitwiseAND(F.lit(mask)) < x.bitwiseAND(F.lit(mask))
            both = F.when(swap, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
            first = F.coalesce(bin_of(F.get(ordered, i - 1)) != bin_of(x), F.lit(True))
            return F.when(first, F.shiftleft(bin_of(x), 24).bitwiseOR(both.bitwiseAND(F.lit(0xFFFFFF))).cast("int"))

        return F.filter(F.transform(ordered, pair), lambda x: x.isNotNull())

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))
    placed = F.transform(let(tokens, kmers), lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long").bitwiseAND(F.lit(mask))))
    return let(F.sort_array(placed), lambda s: let(numbered(s), pairs))


def as_text(sig: Column) -> Column:
    """Eight hexadecimal digits for each bin in use."""
    return F.lower(F.concat_ws("", F.transform(sig, lambda x: F.lpad(F.hex(x), 8, "0"))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated common share of two texts, from their signatures."""
    def bins(s: Column) -> Column:
        return F.transform(s, lambda x: F.shiftright(x, 24))

    used = F.size(F.array_union(bins(a), bins(b)))
    j = F.sqrt(F.size(F.array_intersect(a, b)) / F.greatest(used, F.lit(1)))
    return F.when(used == 0, 1.0).otherwise(2 * j / (1 + j))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with next_<column> of the row with the next larger ``key`` (whole numbers), that of the first row after the last.

    Rows are dealt into stretches of neighbouring keys by quantiles, and the first row of
    every stretch is sent to the stretch before it as well.  So each text is shuffled once,
    and no window holds more than one stretch."""
    spark = docs.sparkSession
    stretches = STRETCHES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.agg(F.min(key), F.percentile_approx(key, [i / stretches for i in range(1, stretches)], 20 * stretches)).first()
    bounds = sorted({b for b in edges[1] or [] if b > edges[0]})
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))]) if bounds else None

    def stretch(k: Column) -> Column:
        """Number of bounds that ``k`` has reached, found by halving steps."""
        if not bounds:
            return F.lit(0)
        reached = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(F.col("_bounds"), n + step - 1) <= k, n + step).otherwise(n))
        return reached

    rows = docs.withColumn("_bounds", F.lit(bounds) if bounds else F.lit(None)).withColumn("_stretch", stretch(F.col(key)))
    starts = F.col(key) == (F.coalesce(F.get("_bounds", F.col("_stretch") - 1), F.lit(edges[0])) if bounds else F.lit(edges[0]))
    before = F.when(F.col("_stretch") > 0, F.col("_stretch") - 1).otherwise(len(bounds))
    own = F.struct(F.col("_stretch").alias("stretch"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("stretch"), F.lit(1).alias("guest"))
    dealt = rows.withColumn("_at", F.explode(F.when(starts, F.array(own, guest)).otherwise(F.array(own)))).drop("_bounds", "_stretch")
    window = Window.partitionBy("_at.stretch").orderBy("_at.guest", key)
    return dealt.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns]).where("_at.guest = 0").drop("_at")


def edit_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text and of an edited text, whose last quarter is replaced by the beginning of the next document,
    with the likeness of the text to the edited one and to the next document."""
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("sig", signature(F.col("text")))
    paired = with_next(rows, "_key", ["text", "sig"])
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter)))
    edited = edited.withColumn("edited_sig", signature(F.col("edited")))
    return edited.select(
        F.col("_key").alias(key), n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sig")).alias("fingerprint"), as_text(F.col("edited_sig")).alias("edited_fingerprint"),
        likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"), likeness(F.col("sig"), F.col("next_sig")).alias("near_next"),
    )


def run_edit_report(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and see how far an edit moves its fingerprint."""
    return edit_report(read_table(spark, base, "documents"))
