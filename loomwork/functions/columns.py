"""Column expressions used across jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://[userinfo@]host[:port][/?#...]; the host is group 1.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)"

# Timestamps written as yyyy-MM-dd HH:mm:ss exactly.
SECOND_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL; NULL when the URL has no scheme or host.

    A regex rather than ``parse_url``: crawled URLs may contain spaces, which
    ``parse_url`` rejects."""
    host = F.lower(F.regexp_extract(F.col(url) if isinstance(url, str) else url, URL_HOST_PATTERN, 1))
    return F.when(host != "", host)


def strict_second_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into timestamp_ntz; NULL for any other shape or an impossible date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(SECOND_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_int_text(text: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return text.rlike(r"^[+-]?[0-9]+$")


def epoch_seconds_ntz(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp_ntz, independent of the session time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long")


def epoch_to_ntz(seconds: Column) -> Column:
    """timestamp_ntz of epoch seconds, computed without the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def hour_of(ts: Column) -> Column:
    """A timestamp_ntz truncated to its hour, without going through the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
