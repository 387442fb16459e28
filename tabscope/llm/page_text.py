"""The main text of web pages, told from menus, adverts and other surroundings.

A page is cut into blocks of text. The first pass decides the clear ones: a block in a
surrounding element or made of links is not main text; one that is long or rich in stop
words is. Short blocks that say nothing either way are left open, and the second pass
gives them the label of their nearest decided neighbours.

A class or an id such as ``no-sidebar`` may name what an element lies beside, not what it
is. So names only count for elements that don't hold the page's main part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.session import ship_package

#: Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from had has have he her his in is it its not of on or she that the their they this to
    was were which will with you au aux avec ce dans de des du elle en est et il je la le les leur mais ne nous ont ou
    par pas plus pour qu que qui sa se ses son sont sur un une vous aber als am auch auf aus bei das dem den der die
    ein eine einen einer er es für hat ich im ist mit nach nicht noch oder sich sie sind so über um und von war wie
    wird zu zum zur al como con del el ellos entre esta este fue ha hay la las lo los más muy no o para pero por se ser
    si sin su sus también una y ya
""".split())

_RAW = "script|style|noscript|template|textarea|select|svg|iframe|object|title|button"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+)>|<[/!?a-z][^>]*(?:>|\Z)""", re.I | re.S)
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_HOLDERS = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_AROUND = frozenset("aside dialog footer form menu nav".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|itemprop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAMED = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|form|masthead|menu
    |nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share(?![_-](?!bar|box|button|icon|link|list|menu|on|this|tool|widget))|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])""", re.I | re.X)
_MOST = 0.8
_LEAST_KNOWN = 0.05
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """One block: its text, the share of it in links, where it stands, and whether it is a paragraph."""

    text: str
    links: float
    around: bool
    article: int
    paragraph: bool


class _Named:
    """An element whose class or id sounds like surroundings; the first one stands for the page."""

    def __init__(self, outer: _Named | None) -> None:
        self.outer = outer
        self.own = self.size = 0  # characters outside of links: not in a further named element, and all
        self.article = self.any_article = self.any_main = False
        self.around = False


def _surrounds(name: str, rest: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is no main text by its kind, and whether it is none by its class or id."""
    if name in _AROUND or name == "header" and not inside:
        return True, False
    named = False
    for key, value in _ATTRIBUTE.findall(rest) if rest else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "role" and _NAMED.search(value):
            return True, False
        named = named or key in ("class", "id") and bool(_NAMED.search(value))
    return False, named


def _believe(named: list[_Named]) -> None:
    """Decide which names hold: not those of elements with the page's main part."""
    for x in reversed(named):
        x.size += x.own
        x.any_article |= x.article
        if x.outer:
            x.outer.size += x.size
            x.outer.any_article |= x.any_article
            x.outer.any_main |= x.any_main
    page = named[0]
    free, article = page.own, page.article
    for x in named[1:]:
        most = x.size > (0.5 if x.any_article else _MOST) * (x.size + free)
        x.around = x.outer.around or not (x.any_main or most and not article)
        if not x.around:
            free += x.own
            article |= x.article


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks of text, without scripts, styles and the like."""
    out: list[Block] = []
    named = [_Named(None)]
    within: list[_Named] = []  # for each block
    parts: list[str] = []
    linked = at = articles = 0
    holders: list[tuple[str, bool, int, _Named]] = []  # name, whether its kind surrounds the main text, number of its article, named element
    link = paragraph = False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * link

    def end() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join(html.unescape(raw).split()):
                _, around, article, inner = holders[-1] if holders else ("", False, 0, named[0])
                out.append(Block(text, linked / len(raw), around, article, paragraph))
                within.append(inner)
                inner.own += 0 if around else len(raw) - linked
            parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link = not tag["close"]
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            end()
            paragraph = name == "p" and not tag["close"]
            if name in _HOLDERS and tag["close"]:
                depth = next((k for k in range(len(holders) - 1, -1, -1) if holders[k][0] == name), None)
                if depth is not None:
                    del holders[depth:]
            elif name in _HOLDERS:
                _, around, article, inner = holders[-1] if holders else ("", False, 0, named[0])
                if not around:
                    around, sounds = _surrounds(name, tag["rest"], article > 0)
                    if sounds:
                        inner = _Named(inner)
                        named.append(inner)
                if name in ("article", "main") and not article and not around:
                    articles += 1
                    article = articles
                    inner.article = True
                    inner.any_main |= name == "main"
                holders.append((name, around, article, inner))
    add(page[at:])
    end()
    _believe(named)
    return [b._replace(around=b.around or x.around) for b, x in zip(out, within, strict=True)]


def main_blocks(found: list[Block], min_chars: int = 80, min_stop_words: float = 0.15, max_links: float = 0.5) -> list[str]:
    """The texts of the blocks that belong to the main text.

    Stop words tell nothing on a page in a language that has none here. Long blocks of such
    a page count as rich in them, so that length and links decide.
    """
    marked = any(b.article and not b.around for b in found)
    words = [_WORD.findall(b.text.lower()) for b in found]
    stops = [sum(w in STOP_WORDS for w in each) for each in words]
    inner = [k for k, b in enumerate(found) if not b.around and b.links <= max_links]
    unknown = sum(stops[k] for k in inner) < _LEAST_KNOWN * sum(len(words[k]) for k in inner)
    labels: list[bool | None] = []
    for k, b in enumerate(found):
        dense = unknown and len(b.text) >= min_chars or stops[k] >= min_stop_words * max(1, len(words[k]))
        if b.around or b.links > max_links and not (b.article and b.paragraph) or marked and not b.article:
            labels.append(False)
        elif len(b.text) >= min_chars and (dense or b.article):
            labels.append(True)
        else:
            labels.append(None if b.article or dense or len(b.text) < min_chars else False)
    nearest: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last, side = None, [None] * len(found)
        for k in order:
            if labels[k] is not None and not found[k].around and not (found[k].article and found[k].links > max_links):
                last = (k, labels[k])
            side[k] = last
        nearest.append(side)
    out = []
    for k, b in enumerate(found):
        label = labels[k]
        if label is None:
            near = [x for side in nearest if (x := side[k]) and found[x[0]].article == b.article]
            least = min((abs(i - k) for i, _ in near), default=0)
            label = any(good for i, good in near if abs(i - k) == least) if near else b.article > 0
        if label:
            out.append(b.text)
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(main_blocks(blocks(page.as_py() or ""))) for page in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page as ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by an empty line, and white space within a block becomes one space.
    The text is empty if the page is null or empty or has no main text. Every input row
    gives one row, repeated ones too; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
