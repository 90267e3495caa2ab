"""Main text of web pages, by their markup and by differencing with the nearest page.

The markup tells much: menus, adverts, forms, comments and the like are left out by their
element, class, id or role, and a page that declares its article is read there alone.  What is left on other pages
may still hold the site's fixtures.  So within each host every page, with a declared article or not, is paired
with the page nearest by URL path, all their text lines are aligned by longest common
subsequence, and the lines that both share are deleted.

Two guards keep articles whole.  Lines of a declared article stay even if a neighbour has
them, since quotations and licence lines come back from page to page.  And pages that
share most of their text are copies of one article, which says nothing about the site;
pages with equal lines are compared as one.

NULL pages and pages without text give an empty text.  A NULL URL, or one without a host,
belongs to no site, and only its markup counts.  Repeated rows get equal texts, an empty table an
empty result; extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import url_host
from loomwork.llm.storage import stored, stored_table
from loomwork.sources.tables import read_table

def _pieces(attributes: str) -> re.Pattern:
    """Comments, tags with such ``attributes``, declarations, text, and a < that begins none of these."""
    return re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)({attributes})>|<[!?][^>]*+>|[^<]++|<", re.DOTALL)


# Attributes may hold > in quotes.  Loops are possessive, as no step back could help.
QUOTED = _pieces(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""")
UNQUOTED = _pieces("[^>]*+")
TAG_START = re.compile("</?[A-Za-z]")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot thead title tr ul".split())
#: Elements whose content is not text, up to their end tag.
RAW = frozenset("script style template noscript textarea title svg iframe object select button canvas audio video math".split())
#: Elements around the article, and words in class, id or role that mark such parts.
AROUND = frozenset("nav aside form footer head dialog menu".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar aside complementary footer contentinfo cookie cookies consent gdpr notice alert newsletter subscribe subscription signup login"
    " share sharing social related recommended comment comments commentlist disqus reply replies respond search popup modal paywall pagination".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

OPEN, MAIN, ARTICLE = 0, 1, 2


def placed_lines(page: str | None) -> list[tuple[str, int]]:
    """Text lines of a page outside its surrounding parts, each with where it stands: in a declared article, in the main part, or openly."""
    page = page or ""
    lines: list[tuple[str, int]] = []
    words: list[str] = []
    inside: list[list] = []  # open elements that matter: name, depth of equal names, place (None: left out)
    at, size, place = 0, len(page), OPEN
    # Each tag is looked for once, so long pages of broken tags take linear time: a tag that never ends, for an odd quote, is
    # text, and from there on quotes don't count; behind the last > only comments can begin.
    last, pieces = page.rfind(">"), QUOTED

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            lines.append((text, place))

    while at < size:
        if at > last and page[at] == "<" and not page.startswith("<!--", at):
            if place is not None:
                words.append("<")
            at += 1
            continue
        token = pieces.match(page, at)
        if token[0] == "<" and TAG_START.match(page, at):
            pieces = UNQUOTED
        at = token.end()
        name = token[2]
        if name is None:
            text = token[0]
            if place is not None and (text[0] != "<" or len(text) == 1):
                words.append(html.unescape(text))
            continue
        name = name.lower()
        if name in BLOCKS and place is not None:
            flush()
        if name == "br" or name in ("td", "th"):
            words.append(" ")
        if token[1]:
            for k in range(len(inside) - 1, -1, -1):
                if inside[k][0] == name:
                    inside[k][1] -= 1
                    if not inside[k][1]:
                        del inside[k:]
                    break
            place = inside[-1][2] if inside else OPEN
            continue
        if name in RAW and not token[3].endswith("/"):
            end = re.compile(f"</{name}\\b", re.IGNORECASE).search(page, at)
            at = page.find(">", end.end()) + 1 if end else 0
            at = at or size
            continue
        if name in VOID:
            continue
        if name == "p" and inside and inside[-1][0] == "p":  # a paragraph ends where the next begins
            inside.pop()
            place = inside[-1][2] if inside else OPEN
        named = {w for m in NAMED.finditer(token[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if token[3] else set()
        if place is None:
            found = None
        elif name in AROUND or named & AROUND_NAMES or (place == OPEN and (name == "header" or "header" in named)):
            found = None
        elif name == "article" or "articlebody" in token[3].lower():
            found = ARTICLE
        elif name == "main" or "main" in named:
            found = max(place, MAIN)
        else:
            found = place
        if found != place:
            inside.append([name, 1, found])
            place = found
        elif inside and inside[-1][0] == name:
            inside[-1][1] += 1
    if place is not None:
        flush()
    return lines


def lines_of(page: str | None) -> list[tuple[str, int]]:
    """The placed lines of a page's article if it declares one, else of its main part, else all."""
    lines = placed_lines(page)
    best = max((p for _, p in lines), default=OPEN)
    return [line for line in lines if line[1] == best]


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    where = defaultdict(list)
    for k in range(len(b) - 1, -1, -1):
        where[b[k]].append(k)
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(a):
        for k in where.get(line, ()):
            n = bisect_left(ends, k)
            link = (i, links[n - 1] if n else None)
            if n == len(ends):
                ends.append(k)
                links.append(link)
            elif k < ends[n]:
                ends[n], links[n] = k, link
    link, found = links[-1] if links else None, []
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes and lengths of all lines of every page, with the length of its main text and each line's position there.

    Lines that can't be deleted have position -1: those of a declared article, and those outside the main text."""
    for batch in batches:
        out = []
        for key, digest, host, path, page in batch.itertuples(index=False):
            lines = placed_lines(page)
            if lines:
                best = max(place for _, place in lines)
                hashes = [xxhash.xxh64_intdigest(text) - (1 << 63) for text, _ in lines]
                at = count()
                spots = [next(at) if place == best != ARTICLE else -1 for _, place in lines]
                whole = sum(len(text) for text, place in lines if place == best)
                out.append((key, digest, host, path, hashes, [len(text) for text, _ in lines], spots, whole))
        yield pd.DataFrame(out, columns=["_key", "_hash", "host", "path", "lines", "sizes", "spots", "whole"])


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Positions in the main text of the lines that a page shares with the nearer of its two neighbours and that can be deleted."""
    def steps(a: str, b: str | None) -> int:
        return -1 if b is None else next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    for batch in batches:
        out = []
        for host, lines, sizes, spots, whole, path, before, after in batch.itertuples(index=False):
            near = before if steps(path, before and before["path"]) >= steps(path, after and after["path"]) else after
            if near is None:
                continue
            shared = [i for i in common_lines(list(lines), list(near["lines"])) if spots[i] >= 0]
            common = sum(sizes[i] for i in shared)
            if shared and 2 * common <= max(whole, near["whole"]):
                out.append((host, lines, spots, [spots[i] for i in shared]))
        yield pd.DataFrame(out, columns=["host", "lines", "spots", "shared"])


def _neighbours(pages: DataFrame) -> DataFrame:
    """Every page with the pages before and after it in its host, by URL path.

    Pages are sorted by range; the outermost pages of every range are sent to the ranges beside it too."""
    me = F.struct("host", "path", "lines", "sizes", "spots", "whole")
    ranged = stored(pages.repartitionByRange("host", "path", "lines").select(me.alias("page"), F.spark_partition_id().alias("part")))
    edges = ranged.groupBy("part").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    row = Window.orderBy("part")  # one row for each partition
    guests = edges.select(F.lag("part").over(row).alias("left"), F.lead("part").over(row).alias("right"), "first", "last")
    guests = guests.select(F.col("first").alias("page"), F.col("left").alias("part")).union(guests.select("last", "right")).where("part IS NOT NULL")
    order = Window.partitionBy("part").orderBy("page")
    both = ranged.withColumn("guest", F.lit(False)).union(guests.select("page", "part", F.lit(True)))

    def beside(page: Column) -> Column:
        return F.when(page["host"] == F.col("page.host"), page)

    found = both.select("page", "guest", F.lag("page").over(order).alias("b"), F.lead("page").over(order).alias("a"))
    return found.where("NOT guest").select(
        "page.host", "page.lines", "page.sizes", "page.spots", "page.whole", "page.path", beside(F.col("b")).alias("before"), beside(F.col("a")).alias("after"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per row: ``key``, ``url``, the main text with one line for each block, and its length in code points."""
    rows = pages.select(
        F.col(key).alias("_key"), F.xxhash64(url, page).alias("_hash"), url_host(F.col(url)).alias("host"),
        F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1).alias("path"), F.col(page).alias("page"))
    kind = rows.schema["_key"].dataType.simpleString()
    compared = stored(rows.where("host IS NOT NULL").mapInPandas(
        _compared, f"_key {kind}, _hash long, host string, path string, lines array<long>, sizes array<int>, spots array<int>, whole long"))
    distinct = compared.groupBy("host", "lines", "sizes", "spots", "whole").agg(F.min("path").alias("path"))
    shared = _neighbours(distinct).mapInPandas(_shared, "host string, lines array<long>, spots array<int>, shared array<int>")
    cuts = stored_table(compared.join(shared, ["host", "lines", "spots"]).select(F.col("_key").alias("_k"), F.col("_hash").alias("_h"), "shared").distinct())

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for whole, gone in batches:
            found = []
            for p, g in zip(whole, gone):
                drop = set() if g is None else set(g)
                found.append("\n".join([line for i, (line, _) in enumerate(lines_of(p)) if i not in drop]))
            yield pd.Series(found, index=whole.index, dtype=object)

    whole = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.xxhash64(url, page).alias("_hash"), F.col(page).alias("_page"))
    same = F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h"))
    return whole.join(cuts, same, "left").select(F.col("_key").alias(key), F.col("_url").alias(url), text("_page", "shared").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def run_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Extract the main text of every stored page."""
    return main_text(read_table(spark, base, "pages"))
