"""Main text of web pages, found block by block."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.columns import without

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is it that for was as with be by on not he his are this or had from at which but have an you were her all she there would their we him been has when who will more no if out so what up about "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus bei sind noch nach wird einer um am haben nur oder aber vor zur bis mehr durch man sein wurde "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur se ne ce il sont avec son aux ou mais comme nous sa ses elle été cette "
    "el los y las del se por con para al lo como su sus más o pero le ha me si sin sobre este ya entre cuando todo esta ser son dos también".split()
)

# A tag ends at its >, or else before the next < or at the end, so that no text is scanned twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?|<[!?][^<>]*+>?|([^<]++|<)",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form button dialog menu head".split())
_ARTICLE = frozenset(("article", "main"))
_WHOLE = frozenset("html body main article".split())  # never set apart by name
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
# A whole name: words for things beside the text, with words for their place; not has-sidebar or comments-open.
_BESIDE = (
    r"(?:ads?|advert[a-z0-9]*|banner|breadcrumbs?|comments?|complementary|cookies?|footer|masthead|menu|nav[a-z0-9]*|newsletter|"
    r"notice|popup|promo[a-z0-9]*|related|share|sidebar|social|sponsor[a-z0-9]*|subscribe|widget)"
)
_PLACE = r"(?:main|site|page|left|right|top|bottom|box|bar|list|links|block|section|area|\d+)"
_NAMED = re.compile(rf"(?:{_PLACE}[-_]+)*{_BESIDE}(?:[-_]+(?:{_BESIDE}|{_PLACE}))*", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]+)", re.I)
GOOD, BAD, SHORT = 1, 0, None


def _named_aside(attributes: str) -> bool:
    """Whether a class, id or role as a whole names something beside the text."""
    return any(_NAMED.fullmatch(name) for found in _NAMES.findall(attributes) for name in "".join(found).split())


class Block(NamedTuple):
    text: str
    linked: int  # characters in links
    links: int
    article: bool  # in an article
    apart: bool  # set apart from the text around it

    @property
    def is_linked(self) -> bool:
        return self.linked > 0.5 * len(self.text)


def _blocks(html: str) -> list[Block]:
    """The page's blocks in order."""
    blocks, parts, stack, still_open = [], [], [], Counter()
    linked = anchors = apart = article = links = breaks = 0

    def close() -> None:
        nonlocal linked, anchors
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, anchors, article > 0, apart > 0))
        parts.clear()
        linked = anchors = 0

    for token in _TOKEN.finditer(html):
        ending, name, attributes, text = token.group(2, 3, 4, 5)
        if text is not None:
            parts.append(text)
            linked += len(text.strip()) if links else 0
            breaks = breaks if text.isspace() else 0
        elif name:
            name = name.lower()
            if name == "br":
                breaks += 1
                parts.append(" ")
                if breaks == 2:
                    close()
                continue
            if name not in _INLINE:
                close()
            if ending:
                if still_open[name]:
                    while stack:
                        last, *kinds = stack.pop()
                        still_open[last] -= 1
                        apart, article, links = apart - kinds[0], article - kinds[1], links - kinds[2]
                        if last == name:
                            break
            elif name not in _VOID and not attributes.endswith("/"):
                kinds = (name in _ASIDE or name == "header" and not article or name not in _WHOLE and _named_aside(attributes), name in _ARTICLE, name == "a")
                apart, article, links = apart + kinds[0], article + kinds[1], links + kinds[2]
                anchors += kinds[2]
                still_open[name] += 1
                stack.append((name, *kinds))
    close()
    return blocks


def _density(text: str) -> float:
    """Share of stop words."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def _has_stop_words(html: str, blocks: list[Block]) -> bool:
    """Whether the page's language, as named or else as its long blocks show, is one of the stop words'."""
    named = _LANGUAGE.search(html)
    if named:
        return named[1].lower() in ("en", "de", "fr", "es")
    return any(len(block.text) >= 70 and not block.apart and _density(block.text) >= 0.1 for block in blocks)


def _first_look(block: Block, menu: bool, stop_words: bool) -> int | None:
    """Decide a block by its place, links, length and, where the language has them, density of stop words."""
    if block.apart or menu:
        return BAD
    if len(block.text) < 70:
        return SHORT
    if block.article:
        return GOOD
    density = _density(block.text) if stop_words else 0.1
    return GOOD if density >= 0.1 and block.linked <= 0.2 * len(block.text) else BAD if density < 0.05 else SHORT


def _menus(blocks: list[Block]) -> list[bool]:
    """Whether each block is mostly links and, in an article, one of a group of three or more of them."""
    found = []
    kind = lambda block: (block.is_linked, block.article, len(block.text) - block.linked > 2)  # words beside the links
    for (linked, article, _), run in groupby(blocks, kind):
        run = list(run)
        found += [linked and (not article or sum(block.links for block in run) >= 3)] * len(run)
    return found


def main_text(html: str) -> str:
    """The page's main text, its blocks separated by an empty line."""
    blocks = _blocks(html)
    stop_words = _has_stop_words(html, blocks)
    labels = [_first_look(block, menu, stop_words) for block, menu in zip(blocks, _menus(blocks), strict=True)]
    decided = [k for k, label in enumerate(labels) if label is not None and not blocks[k].apart]
    before, kept = -1, []
    for k, block in enumerate(blocks):
        label = labels[k]
        if label is None:
            while before + 1 < len(decided) and decided[before + 1] < k:
                before += 1
            near = [at for at in decided[max(before, 0): before + 2] if blocks[at].article == block.article]
            label = max((-abs(at - k), labels[at]) for at in near)[1] if near else int(block.article)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, and ``n_chars``, its code points.

    Blocks end at every element that is not inline and at empty lines. Menus, headers,
    footers, forms and blocks named as adverts, notices or comments are out. Other
    blocks are judged by length, link density and stop words; short ones follow their
    nearest decided neighbour, a good one on a tie. In an article, only groups of three
    or more links count as a menu. Null and empty pages have an empty
    text; repeated rows are treated alike; columns of the two names are replaced.
    """

    @F.arrow_udf("string")
    def text_of(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in html], pa.string())

    found = pages.select(*without(pages, "text", "n_chars"), text_of(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", "n_chars")
