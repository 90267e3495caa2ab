"""Function queries on small made-up tables, with values worked out by hand; the last row of each table is all NULL but for its key."""

import datetime as dt
import hashlib
import math
import zlib

import pytest

from loomwork.operators import relational
from loomwork.sources import formats

D, T = dt.date, dt.datetime
TEXT = b"Good day, all. Bye now!"
TABLES = {
    "customer": ("c_custkey long, c_name string, c_mktsegment string, c_nationkey int, c_acctbal double",
                 [(7, "Ana Bø", "AUTO", 3, 1234.5), (8, None, None, None, None)]),
    "part": ("p_partkey long, p_name string, p_type string, p_brand string, p_size int, p_retailprice double",
             [(1, "green apple", "SMALL BRASS PIN", "Brand#12", 5, 9.5), (2, None, None, None, None, None)]),
    "orders": ("o_orderkey long, o_totalprice double, o_orderstatus string, o_orderdate timestamp_ntz, o_orderpriority string",
               [(10, 250000.25, "F", T(1998, 1, 31), "1-URGENT"), (11, None, None, None, None)]),
    "events": ("event_id long, ts timestamp_ntz, props string, event_type string",
               [(1, T(2024, 2, 29, 23, 40, 5, 7), '{"k": 60}', "view"), (2, None, None, None), (3, T(2024, 3, 1, 0, 10), "{broken", "click")]),
    "lineitem": ("l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, l_tax double",
                 [(1, 4, 4.0, 17.5, 0.5, 0.25), (2, 1, None, None, None, None)]),
    "documents": ("doc_id long, text string, source string", [(1, TEXT.decode(), "web"), (2, None, None)]),
    "pages": ("page_id long, url string", [(1, "https://Shop.Example.com/a%20b/c?ref=x&page=2#top"), (2, None)]),
    "embeddings": ("vec_id long, embedding array<float>, label int", [(1, [0.5, 1.5], 4), (2, None, None)]),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


EXPECTED = {
    "string_build": {"concat": "Ana Bø/AUTO", "concat_ws": "AUTO-3", "format_string": "Ana Bø has 1234.50", "format_number": "1,234.50", "lpad": "0003",
                     "rpad": "AUTO........", "repeat": "ababab", "printf": "00007", "space": "[  ]", "elt": "AUTO"},
    "string_edit": {"initcap": "Green Apple", "lower": "small brass pin", "upper": "BRAND#12", "trim": "Brand#12", "ltrim": "Brand#12  ", "rtrim": "  Brand#12",
                    "reverse": "21#dnarB", "substr": "green", "substring_index": "SMALL BRASS", "translate": "Brand_12"},
    "string_search": {"length": 11, "instr": 7, "locate": 3, "find_in_set": 2},
    "string_regex": {"first_word": "Good", "masked_source": "w*b", "pieces": 5, "first_sentence": ["Good", "day", "all"]},
    "string_fuzzy": {"distance": 1, "soundex": "G651"},
    "string_codec": {"ascii": 65, "base64": "QW5hIELDuA==", "round_trip": "Ana Bø", "utf8_hex": "4155544F", "decoded": "Ana Bø"},
    "url_parts": {"host": "shop.example.com", "query": "ref=x&page=2", "page": "2", "path": "/a b/c"},
    "xpath_extract": {"key": 10, "price": 250000.25, "status": "F", "big": True, "texts": ["10", "250000.25", "F"], "fields": 3.0, "key_int": 10,
                      "status_length": 1, "price_float": 250000.25},
    "date_parts": {"year": 2024, "quarter": 1, "month": 2, "day": 29, "dayofyear": 60, "week": 9, "hour": 23, "minute": 40, "second": 5},
    "date_arithmetic": {"add_months": D(1998, 2, 28), "date_add": D(1998, 2, 10), "date_sub": D(1998, 1, 21), "datediff": 335, "last_day": D(1998, 1, 31),
                        "next_monday": D(1998, 2, 2), "month_start": D(1998, 1, 1), "months_between": 11 + 1 / 31},
    "date_convert": {"formatted": "2024-02-29 23:40", "date": D(2024, 2, 29), "micros": 1709250005000007, "through_unix_time": "2024-02-29 23:40:05",
                     "shanghai": T(2024, 3, 1, 7, 40, 5, 7), "from_shanghai": T(2024, 2, 29, 15, 40, 5, 7)},
    "math_basic": {"unit_price": 4.375, "by_zero": None, "mod": 1, "pmod": 2, "abs": 4.0, "sign": -1.0, "greatest": 25.0, "least": 4.0, "factorial": 24},
    "math_round": {"round": 2.5, "bround": 2.5, "rint": 2.0, "ceil": 3, "floor": 2},
    "math_exp_log": {"exp": math.exp(0.08), "expm1": math.expm1(0.08), "ln": math.log(4), "log2_via_base": 2.0, "log2": 2.0, "log10": math.log10(4),
                     "log1p": math.log(5), "pow": 2.0, "sqrt": 2.0, "cbrt": 4 ** (1 / 3), "hypot": math.sqrt(32)},
    "math_trig": {"sin": math.sin(0.5), "cos": math.cos(0.5), "tan": math.tan(0.5), "asin": math.pi / 6, "acos": math.pi / 3, "atan": math.atan(0.5),
                  "atan2": math.atan(0.5), "sinh": math.sinh(0.5), "cosh": math.cosh(0.5), "tanh": math.tanh(0.5), "degrees": 90 / math.pi,
                  "radians": math.pi / 360, "two_pi": math.tau},
    "bits_and_bases": {"and": 10, "or": 11, "xor": 13, "not": -11, "shl": 40, "shr": 2, "ushr": 15, "bin": "1010", "hex": "A", "base36": "A"},
    "null_handling": {"coalesce": 0.5, "ifnull": 0.5, "nvl2": "set", "nullif": 4, "nanvl": 0.25, "isnull": False},
    "hashes": {"md5": hashlib.md5(TEXT).hexdigest(), "sha1": hashlib.sha1(TEXT).hexdigest(), "sha256": hashlib.sha256(TEXT).hexdigest(), "crc32": zlib.crc32(TEXT)},
    "collections": {"array": ["Brand#12", "SMALL BRASS PIN"], "has_green": True, "words": 2, "sorted": ["apple", "green"],
                    "map": {"brand": "Brand#12", "type": "SMALL BRASS PIN"}, "map_keys": ["brand", "type"], "map_values": ["Brand#12", "SMALL BRASS PIN"],
                    "str_map": {"size": "5", "brand": "Brand#12"}},
    "json_extract": {"k": 60, "k_text": "60"},
    "json_struct": {"k": 60, "json": '{"event_type":"view","p":{"k":60}}'},
    "cast_types": {"price_int": 250000, "order_date": D(1998, 1, 31), "key_text": "10", "priority_as_int": None, "priority_digit": 1, "finished": True},
    "nested_access": {"first": 0.5, "missing": None, "dims": 2, "by_key": 4, "missing_key": None, "field": 4},
}
# What a row of NULLs gives where that isn't NULL.
OF_NULLS = {
    "string_build": {"concat_ws": "", "format_string": "null has nu", "repeat": "ababab", "printf": "00008", "space": "[  ]"},
    "math_trig": {"two_pi": math.tau},
    "math_basic": {"mod": 1, "pmod": 2, "greatest": 25.0, "least": 25.0, "factorial": 1},
    "bits_and_bases": {"and": 11, "or": 11, "xor": 12, "not": -12, "shl": 44, "shr": 2, "ushr": 15, "bin": "1011", "hex": "B", "base36": "B"},
    "null_handling": {"coalesce": 0.0, "ifnull": -1.0, "nvl2": "unset", "isnull": True},
    "collections": {"array": [None, None], "map": {"brand": None, "type": None}, "map_keys": ["brand", "type"], "map_values": [None, None]},
    "cast_types": {"key_text": "11"},
    "string_codec": {}, "hashes": {},
}


def _same(found, expected):
    return found == pytest.approx(expected, rel=1e-8) if isinstance(expected, float) else found == expected


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_values(spark, base, name):
    rows = getattr(relational, f"run_{name}")(spark, base).collect()
    first = rows[0].asDict()
    assert {k: first[k] for k, v in EXPECTED[name].items() if not _same(first[k], v)} == {}
    if name not in ("json_struct", "xpath_extract"):
        nulls = rows[1].asDict()
        expected = {k: OF_NULLS.get(name, {}).get(k) for k in EXPECTED[name]}
        assert {k: nulls[k] for k, v in expected.items() if not _same(nulls[k], v)} == {}


def test_values_do_not_depend_on_the_session_zone(spark, base):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            buckets = relational.run_time_buckets(spark, base).orderBy("window_start")
            found.append((relational.run_date_convert(spark, base).collect(), buckets.collect()))
        assert found[0] == found[1]
        assert [(r.window_start, r.events) for r in found[0][1]] == [(T(2024, 2, 29, 23), 1), (T(2024, 2, 29, 23, 30), 2), (T(2024, 3, 1), 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_broken_records_are_kept_dropped_or_refused(spark, base):
    def read(mode):
        return [tuple(r) for r in formats.run_malformed_records(spark, base, mode).orderBy("event_id").collect()]

    assert read("PERMISSIVE") == [(1, 60, None), (2, None, None), (3, None, "{broken")]
    assert read("DROPMALFORMED") == [(1, 60, None), (2, None, None)]
    with pytest.raises(Exception, match="(?i)malformed"):
        read("FAILFAST")


def test_row_context(spark, base):
    rows = relational.run_row_context(spark, base).collect()
    assert rows[0].file.endswith(".parquet") and rows[0].database == "default" and len({r.row_id for r in rows}) == 2
    assert all(0 <= r.uniform < 1 for r in rows) and rows == relational.run_row_context(spark, base).collect()
