"""The main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each
block by what surrounds it (an article, a menu, an advert), by its share of
link text, its length and its share of stop words. Short or unclear blocks stay
open; the second pass gives them the label of the nearest decided neighbour.
Class and id names are only hints: an element named like page furniture is kept
if it holds long prose, and so is long prose outside an element named as content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups
from assetlens.llm.quality_rules import STOP_WORDS

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
NAMED = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LETTERS = re.compile(r"[a-z]+")

#: Elements whose content is never text to read.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements that hold page furniture.
FURNITURE = {
    "head", "nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "label", "fieldset", "object", "canvas",
}
#: Words in class, id or role names that mark page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion",
    "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "overlay", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "warning", "widget",
}
#: Those that name lists of other texts, whose articles are not the page's own.
OTHER_TEXTS = {
    "ad", "ads", "comment", "comments", "discussion", "disqus", "promo", "recommended", "related", "replies", "reply", "respond",
    "sponsored",
}
#: Elements whose ids are made from their own words, as targets of links.
ID_FROM_TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "blockquote", "pre", "figure", "table"}
#: Words in such names that mark the main text.
MAIN_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag ends the open element of these kinds on top of the stack.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}

LONG_CHARS = 200
SHORT_CHARS = 70
MANY_LINKS = 0.5
STOP_SHARE = 0.1
#: A page with a smaller share of known stop words is in another language.
FOREIGN_SHARE = 0.02


@dataclass
class Block:
    """Text between two block borders. ``good`` is None while undecided.

    ``hint`` is the number of the closest element around it that is named like
    page furniture, 0 for none. A button or named word within a line does not
    speak for the whole line.
    """

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    started: bool = False
    furniture: bool = False
    hint: int = 0
    main: bool = False
    good: bool | None = None
    text: str = ""


@dataclass
class Element:
    """An open element: its tag and what it says about the text in it."""

    tag: str = ""
    furniture: bool = False
    hint: int = 0
    others: bool = False
    main: bool = False


def _inside(parent: Element, tag: str, attributes: str, number: int, in_form: bool) -> Element:
    """The element ``tag`` in ``parent``; ``number`` tells it from others, ``in_form`` if only a form makes it furniture."""
    if tag in ("html", "body"):
        return Element(tag)
    names = set()
    for match in NAMED.finditer(attributes):
        if match[1].lower() != "id" or tag not in ID_FROM_TEXT:
            names.update(LETTERS.findall((match[2] or match[3] or match[4] or "").lower()))
    own = bool(names & FURNITURE_NAMES)
    others = parent.others or bool(names & OTHER_TEXTS)
    if tag in ("article", "main"):
        # some pages wrap everything in one form, or in an element whose names tell of a sidebar
        named = own and not names & MAIN_NAMES
        hint = number if named else parent.hint if others else 0
        return Element(tag, parent.furniture and not in_form, hint, others, True)
    if names & MAIN_NAMES and tag in ("div", "section", "td"):
        own = bool(names & FURNITURE_NAMES & {"comment", "comments", "related", "ad", "ads", "footer", "header", "sidebar"})
        return Element(tag, parent.furniture, number if own else parent.hint, others, True)
    furniture = parent.furniture or tag in FURNITURE or (tag == "header" and not parent.main)
    return Element(tag, furniture, number if own else parent.hint, others, parent.main)


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, undecided."""
    blocks, block = [], Block()
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    at = breaks = links = 0

    def end_block() -> None:
        nonlocal block
        text = " ".join(html.unescape("".join(block.pieces)).split())
        if text:
            block.text = text
            blocks.append(block)
        block = Block()

    def add(piece: str) -> None:
        nonlocal breaks
        if not piece.isspace():
            breaks = 0
            around = stack[-1] if stack else Element()
            if block.started:
                # elements further out have lower numbers
                block.furniture, block.hint = block.furniture and around.furniture, min(block.hint, around.hint)
                block.main = block.main or around.main
            else:
                block.started, block.furniture, block.hint, block.main = True, around.furniture, around.hint, around.main
            if links:
                block.linked += len(piece)
        block.pieces.append(piece)

    while match := TOKEN.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if tag == "svg" and attributes.endswith("/"):
            continue  # a drawing, unlike a script, may close itself
        if not closing and tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            breaks += 1
            block.pieces.append(" ")
            if breaks == 2:
                end_block()
            continue
        if tag in BLOCK:
            end_block()
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            while opened[tag]:
                opened[stack[-1].tag] -= 1
                if stack.pop().tag == tag:
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            while stack and (stack[-1].tag in CLOSED_BY.get(tag, ()) or stack[-1].tag == "p" and tag in BLOCK):
                opened[stack.pop().tag] -= 1
            parent = stack[-1] if stack else Element()
            in_form = tag in ("article", "main") and not any(opened[t] for t in FURNITURE | {"header"} if t != "form")
            stack.append(_inside(parent, tag, attributes, at, in_form))
            opened[tag] += 1
    if at < len(page):
        add(page[at:])
    end_block()
    return blocks


def main_text(page: str) -> str:
    """The blocks of the main text, one a line; empty for a page without any."""
    blocks = blocks_of(page)
    words = [w.lower().strip(".,;:!?") for b in blocks for w in b.text.split(" ") if not b.furniture]
    # in a language whose stop words are not known, length and links have to do
    foreign = sum(w in STOP_WORDS for w in words) < FOREIGN_SHARE * len(words)
    shares = []
    prose: Counter[int] = Counter()
    for b in blocks:
        words = b.text.split(" ")
        link_share = b.linked / max(1, sum(map(len, b.pieces)))
        stop_share = 1.0 if foreign else sum(w.lower().strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        shares.append((link_share, stop_share))
        if len(b.text) >= SHORT_CHARS and stop_share >= STOP_SHARE and link_share <= MANY_LINKS:
            prose[b.hint] += len(b.text)
    for b, (link_share, stop_share) in zip(blocks, shares):
        if b.furniture or (b.hint and prose[b.hint] < LONG_CHARS):
            b.good = False
        elif link_share > MANY_LINKS:
            b.good = False if not b.main or len(b.text) < SHORT_CHARS else None
        elif b.main or (len(b.text) >= LONG_CHARS and stop_share >= STOP_SHARE):
            b.good = True
        elif len(b.text) >= SHORT_CHARS and stop_share >= STOP_SHARE and link_share == 0:
            b.good = True
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, b in enumerate(blocks):
        if b.good is not None:
            last = (i, b.good)
        before.append(last)
    after = None
    kept = []
    for i in range(len(blocks) - 1, -1, -1):
        b = blocks[i]
        if b.good is not None:
            after = (i, b.good)
            label = b.good
        else:
            near = [(abs(i - j), not good) for j, good in filter(None, (before[i], after))]
            label = not min(near)[1] if near else True
        if label:
            kept.append(b.text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; a null page gives an empty text.

    Repeated rows are answered one by one, and an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, column):
            texts = [main_text(page) for page in group.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [group.column("page_id"), group.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", column).mapInArrow(run, f"page_id {kind}, url string, text string")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
