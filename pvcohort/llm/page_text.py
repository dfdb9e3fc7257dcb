"""Main text of web pages: the contiguous region with the highest score.

Words score positive and tags negative, and a linear scan finds the run of blocks with the
largest sum.  What a tag costs is learned from pages that mark up their article: the rarer a
tag is inside articles, the more it costs.  Menus, adverts, forms, reader comments and the like
add nothing to a region, and are left out of its text where an article encloses them.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.sources.tables import read_table

#: Pages that the tag costs are learned from, at most (on average).
SAMPLE_PAGES = 2_000
LARGEST_COST = 1.5
#: What it costs a region to pass over a block of a menu, an advert and so on.
ASIDE_COST = 1.0

ARTICLE = {"article", "main"}
BLOCKS = {"address", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"} | ARTICLE
#: Elements that never hold article text; a header inside an article is its heading.
ASIDE = {"aside", "button", "dialog", "fieldset", "footer", "form", "head", "header", "menu", "nav", "select"}
#: Words in class, id and role attributes that mark the same.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "form", "gdpr",
               "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Last words of names that only say how something is laid out: an ad-box is an ad.
HOLDERS = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "group",
           "icons", "inner", "item", "items", "left", "link", "links", "list", "panel", "posts", "right", "row", "section",
           "slot", "stories", "text", "thread", "top", "unit", "wrap", "wrapper"}
#: Words that make a name tell what is beside or inside an element, not what it is.
STATES = {"has", "hide", "no", "show", "with", "without"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_token = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>", re.S | re.I)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_name_part = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block-level tags, and the opening tags before and inside it."""
    text: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    aside: bool = False
    article: bool = False


@lru_cache(1 << 14)
def _names_aside(name: str) -> bool:
    """Whether a class, id or role names a menu, an advert and so on: its main word does, which comes last."""
    parts = [p.lower() for p in _name_part.findall(name)]
    while parts and parts[-1] in HOLDERS:
        parts.pop()
    return bool(parts) and parts[-1] in ASIDE_NAMES and STATES.isdisjoint(parts)


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE:
        return not (in_article and name == "header")
    return name not in ARTICLE and name != "body" and bool(attributes) and any(
        _names_aside(x) for value in _names.findall(attributes) for x in value.strip("\"'").split())


def _wrappers(page: str) -> set[int]:
    """Where the elements begin that hold most of the page's text."""
    opened: dict[str, list[tuple[int, int]]] = {}
    held, size, at = [], 0, 0
    for m in _token.finditer(page):
        size += len(page[at: m.start()].strip())
        at, name = m.end(), (m[3] or "").lower()
        if not name or name in VOID or m[4].endswith("/"):
            continue
        if not m[2]:
            opened.setdefault(name, []).append((m.start(), size))
        elif opened.get(name):
            start, before = opened[name].pop()
            held.append((start, size - before))
    size += len(page[at:].strip())
    held += [(start, size - before) for left in opened.values() for start, before in left]
    return {start for start, n in held if 2 * n > size}


def page_blocks(page: str) -> list[Block]:
    """Cut a page into blocks; unclosed and wrongly nested elements do no harm.

    An element that holds most of the page's text is no aside, whatever its class, id or role.
    """
    blocks = _cut(page, set())
    sizes = [sum(len(t.strip()) for t in b.text) for b in blocks]
    if 2 * sum(n for n, b in zip(sizes, blocks) if b.aside) > sum(sizes):
        return _cut(page, _wrappers(page))
    return blocks


def _cut(page: str, wrappers: set[int]) -> list[Block]:
    blocks, at = [Block()], 0
    articles, aside, depth = 0, "", 0  # the open aside element and how many of its name are open in it
    for m in _token.finditer(page):
        if m.start() > at:
            blocks[-1].text.append(page[at: m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in ASIDE or name == aside:
            blocks.append(Block())
        opens = not m[2] and name not in VOID and not m[4].endswith("/")
        if name in ARTICLE:
            articles = max(0, articles + (1 if opens else -1))
            if opens and not (aside and articles > 1):
                aside, depth = "", 0  # an article begins: whatever stood before it was left open
        if aside:
            depth += (name == aside) * (1 if opens else -1)
            aside = aside if depth > 0 else ""
        elif opens and _is_aside(name, "" if m.start() in wrappers else m[4], articles > 0):
            aside, depth = name, 1
            if name not in BLOCKS and name not in ASIDE:
                blocks.append(Block())
        if not m[2]:
            blocks[-1].tags.append(name)
        blocks[-1].aside, blocks[-1].article = bool(aside), articles > 0
        if name == "br":
            blocks[-1].text.append(" ")
    blocks[-1].text.append(page[at:])
    return blocks


def main_text(page: str | None, costs: Mapping[str, float]) -> str:
    """The text of the best region: white space within a block is one space, blocks are lines."""
    blocks = page_blocks(page or "")
    lines = [" ".join(html.unescape("".join(b.text)).split()) for b in blocks]
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for i, (b, line) in enumerate(zip(blocks, lines)):
        if total <= 0:
            total, start = 0.0, i
        else:
            total -= sum(costs.get(t, -math.log(0.5)) for t in b.tags) if not b.aside else ASIDE_COST
        total += line.count(" ") + 1 if line and not b.aside else 0
        if total > best:
            best, best_from, best_to = total, start, i + 1
    return "\n".join(line for b, line in zip(blocks[best_from:best_to], lines[best_from:best_to]) if line and not b.aside)


def learn_tag_costs(pages: DataFrame, page: str = "html", sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Minus the log of the share of each tag that stands inside articles, from pages that mark theirs."""
    labelled = pages.select(F.col(page).cast("string").alias("page")).where(F.col("page").rlike(r"(?i)<(article|main)\b"))
    n = labelled.count()
    turn = F.pmod(F.xxhash64("page"), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for b in page_blocks(text):
                    for t in b.tags:
                        seen.setdefault(t[:40], [0, 0])[b.article and not b.aside] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([v[0] for v in seen.values()], pa.int64()),
                                          pa.array([v[1] for v in seen.values()], pa.int64())], ["tag", "outside", "inside"])

    counts = (labelled.where(turn < sample / max(n, 1)).mapInArrow(count, "tag string, outside bigint, inside bigint")
              .groupBy("tag").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside")).collect())
    return {r["tag"]: min(LARGEST_COST, -math.log((r["inside"] + 1) / (r["inside"] + r["outside"] + 2))) for r in counts}


def extracted_text(page: Column, costs: Mapping[str, float]) -> Column:
    """Main text of an HTML column; empty for null, for pages without words and for asides alone."""
    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p if isinstance(p, str) else None, costs) for p in batch], dtype=object)

    return extract(page.cast("string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    costs = learn_tag_costs(pages)
    return (pages.select("page_id", "url", extracted_text(F.col("html"), costs).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
