"""Main text of web pages by differencing pages with near addresses.

Pages of one site share their frame. Each page is paired with the next one on
its host in the order of their paths, both are read as lines of text, and lines
that a longest common subsequence finds in both are frame and go. Where the
markup itself says what the article is, it decides: lines inside an article stay
even if another page repeats them, lines in menus, adverts and the like never do.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.ordered import deal_in_order

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"""
                 r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>""", re.IGNORECASE | re.DOTALL)
#: Elements whose text runs on within a line; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output "
                   "picture q ruby rb rp rt s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
FRAME = frozenset("nav header footer aside form button dialog menu".split())
#: Words in a class, id or role that mark parts around the article.
FRAME_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|"""
                         r"""consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"""
                         r"""popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])""",
                         re.IGNORECASE)
#: Elements whose end tag may be left out: what a new one of them ends, unless one of the latter lies in between.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
        "tbody": (("tbody", "thead", "tfoot"), ("table",)), "tfoot": (("tbody", "thead", "tfoot"), ("table",))}
#: These end an open paragraph.
ENDS |= {name: (("p",), ("table", "td", "th", "button")) for name in
         "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
         "h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()}
OUTSIDE, INSIDE = 0, 1


def lines_of(html: str) -> list[tuple[int, str]]:
    """Text lines of a page that no frame element holds, each with whether it lies inside an article.

    An element ends with its end tag, with its parent, or where HTML lets the end
    tag be left out. One that only its class, id or role calls a frame is none if
    it holds most of the text.
    """
    lines, parts, at = [], [], 0
    #: Open elements as (name, innermost frame or -1, whether in an article), and their places by name.
    stack: list[tuple[str, int, bool]] = [("", -1, False)]
    places: defaultdict[str, list[int]] = defaultdict(list)
    #: Frames as (frame around it or -1, whether by name only).
    frames: list[tuple[int, bool]] = []

    def innermost(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=0)

    def end(names: Iterable[str], within: Iterable[str]) -> None:
        """End the innermost element of these names and all that it holds, unless it lies around one of ``within``."""
        place = innermost(names)
        if place > innermost(within):
            while len(stack) > place:
                places[stack.pop()[0]].pop()

    def end_line() -> None:
        if parts:
            lines.append((INSIDE if stack[-1][2] else OUTSIDE, parts.copy()))
            parts.clear()

    for tag in TAG.finditer(html):
        if tag.start() > at:
            parts.append((stack[-1][1], html[at:tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append((stack[-1][1], " "))
        if name in ("html", "body", "head"):
            continue
        if tag[2]:
            if places[name]:
                end((name,), () if name in ARTICLE else ENDS[name][1] if name in ("li", "td", "th", "tr") else ARTICLE)
            continue
        if name in ENDS:
            end(*ENDS[name])
        if name in VOID:
            continue
        _, frame, article = stack[-1]
        around = frame
        if name in ARTICLE:
            frame, article = frame if article else -1, True
        elif (marked := name in FRAME and not (name == "header" and article)) or tag[4] and FRAME_NAMES.search(tag[4]):
            frames.append((frame, not marked))
            frame = len(frames) - 1
        if name not in INLINE or frame >= 0 or around >= 0:
            places[name].append(len(stack))
            stack.append((name, frame, article))
    parts.append((stack[-1][1], html[at:]))
    end_line()

    sizes, total = [0] * len(frames), 0
    for _, pieces in lines:
        for frame, text in pieces:
            if frame < 0:
                total += len(text.strip())
            else:
                sizes[frame] += len(text.strip())
    for i in reversed(range(len(frames))):
        around, named = frames[i]
        if named and around >= 0:
            sizes[around] += sizes[i]
        elif named:
            total += sizes[i]
    dropped: list[bool] = []
    for (around, named), size in zip(frames, sizes):
        dropped.append(around >= 0 and dropped[around] or not named or 2 * size <= total)
    kept = ((place, " ".join(unescape("".join(text for frame, text in pieces if frame < 0 or not dropped[frame])).split()))
            for place, pieces in lines)
    return [(place, line) for place, line in kept if line]


def common_lines(own: list[str], other: list[str]) -> set[int]:
    """Indices in ``own`` of a longest common subsequence with ``other``; runs of equal lines count as one."""
    runs = [(line, [i for i, _ in run]) for line, run in groupby(enumerate(own), key=lambda x: x[1])]
    places: dict[str, list[int]] = {}
    for j, (line, _) in enumerate(groupby(other)):
        places.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, (line, _) in enumerate(runs):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.update(runs[chain[0]][1])
        chain = chain[1]
    return found


def main_text(lines: list[tuple[int, str]], near: list[tuple[int, str]] | None) -> str:
    """The text of a page, given its lines and those of a near page of the same site, if any."""
    shared = common_lines([line for _, line in lines], [line for _, line in near]) if near else set()
    marked = any(place == INSIDE for place, _ in lines)
    return "\n\n".join(line for i, (place, line) in enumerate(lines)
                       if place == INSIDE or not marked and i not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) with the main text of every row of ``pages(page_id, url, html)``.

    Lines are joined by two line breaks; character references are decoded and
    white space within a line becomes one space. A null or empty page, or one
    without text, gets an empty text. The last page of a site is compared with
    the one before it. A page without a url has no site, and rows that repeat a
    url are neighbours like any other. Other columns are ignored.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def finish(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches):
        before, held, rows = None, None, []

        def settle(following):
            """Add the held page, compared with its successor or else its predecessor on the same site."""
            near = next((p[4] for p in (following, before) if p and p[2] == held[2] and p[3] == held[3]), None)
            text = main_text(held[4], near if held[2] else None)
            rows.append((held[0], held[1], text, len(text)))

        for batch in batches:
            for page_id, url, html, host, part, visitor in zip(*(column.to_pylist() for column in batch.columns)):
                page = (page_id, url, host, part, lines_of(html))
                if held and held[3] == part:
                    settle(page)
                    before = held
                elif held:
                    settle(None)
                    before = None
                held = None if visitor else page
                if len(rows) >= 100:
                    yield finish(rows)
                    rows = []
        if held:
            settle(None)
        if rows:
            yield finish(rows)

    address = F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))),
                               r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    host = F.regexp_extract(address, "//([^/?#]*)", 1)
    path = F.regexp_extract(address, "//[^/?#]*(.*)", 1)
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"),
                       F.concat_ws("\n", host, path, F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"))
                       .alias("place_key"))
    return deal_in_order(own, "place_key", ["html"]).select("page_id", "url", "html", "host", "part", "visitor") \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{table_dir}/pages.parquet"))
