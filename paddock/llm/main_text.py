"""The main text of web pages, found by how dense their text is.

An article has many characters for each tag.  Menus and footers have few, and most
of those sit in links.  The density of an element is its number of characters per
tag, adjusted for links.  The element whose children have the largest densities
together holds the article, and the least density on the way to it from the page's
body tells what else belongs to it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

from pyspark.sql import DataFrame

from paddock.llm.rows import add_from_text

# A comment, an element whose content isn't markup, a tag, or what browsers skip.
# Each may be cut off by the end of the page.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z]+")
PART_OF_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that end where the next one of their kind starts.
ENDED_BY_NEXT = frozenset("dd dt li option td th tr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = frozenset("article main".split())
# Elements that never are part of an article.
NO_ARTICLE = frozenset(
    "aside audio button canvas dialog footer form head map menu nav noscript object search select svg template video".split()
)
# Words in the class, id or role of menus, headers, footers, sidebars, notices, adverts and forms.
SURROUNDINGS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog disclaimer footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promotion recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
# The same for what readers write.
READERS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
# With one of these, a header is the article's own.
ARTICLE_NAMES = frozenset("article content entry post story".split())


class Element:
    """An element with its text and elements in order; text is marked if it is a link's."""

    def __init__(self, tag: str, parent: Element | None = None, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.names = tag, parent, names
        self.parts: list[tuple[str, bool] | Element] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.holds_article = False
        self.density = self.density_sum = 0.0


def words_of(names: str) -> frozenset[str]:
    """Whole words, and the parts of those that are written with capitals inside."""
    if not names:
        return frozenset()
    return frozenset(word.lower() for word in WORD.findall(names) + PART_OF_WORD.findall(names))


def parse(html: str) -> list[Element]:
    """The elements of a page in page order, the page itself first."""
    page = Element("html")
    elements, opened, count, in_link, last = [page], [page], Counter(), False, 0

    def close(tag: str) -> None:
        while opened[-1].tag != tag:
            count[opened.pop().tag] -= 1
        count[opened.pop().tag] -= 1

    def add_text(text: str) -> None:
        if text:
            opened[-1].parts.append((unescape(text), in_link))

    for found in MARKUP.finditer(html):
        add_text(html[last : found.start()])
        last = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            in_link = in_link and tag != "a"
            # The end of a phrase doesn't end the blocks inside it.
            inner = next((x.tag for x in reversed(opened) if x.tag == tag or x.tag in BLOCKS), tag)
            if count[tag] and (tag in BLOCKS or inner == tag):
                close(tag)
            continue
        if tag in BLOCKS and count["p"]:
            close("p")
        if tag in ENDED_BY_NEXT and opened[-1].tag == tag:
            close(tag)
        in_link = in_link or tag == "a"
        names = " ".join(NAMES.findall(found["attributes"]))
        element = Element(tag, opened[-1], words_of(names))
        opened[-1].parts.append(element)
        elements.append(element)
        if tag not in EMPTY:
            opened.append(element)
            count[tag] += 1
    add_text(html[last:])
    return elements


def is_surrounding(element: Element, in_article: bool) -> bool:
    """Whether an element is none of the article's, by its tag and names."""
    if element.tag in NO_ARTICLE or element.names & READERS:
        return True
    if element.tag in ARTICLES or element.tag in ("html", "body") or element.holds_article:
        return False
    names = element.names & SURROUNDINGS
    if in_article or element.names & ARTICLE_NAMES:
        names -= {"header"}
    return bool(names) or (element.tag == "header" and not in_article)


def without_surroundings(elements: list[Element]) -> list[Element]:
    """The elements that may be the article's; the others lose their parts."""
    for element in reversed(elements[1:]):
        element.parent.holds_article |= element.holds_article or element.tag in ARTICLES
    dropped, in_article, kept = set(), set(), []
    for element in elements:
        if element.parent in in_article or element.tag in ARTICLES:
            in_article.add(element)
        if element.parent in dropped or is_surrounding(element, element in in_article):
            dropped.add(element)
            element.parts = []
        else:
            kept.append(element)
    return kept


def measure(elements: list[Element]) -> None:
    """Set the density of every element, and the sum of those of its children.

    Blocks and links count as tags.  Text that stands in an element by itself counts
    as a child.  The logarithms are those of composite text density: much text in
    links lowers the density, the more so if the page has few links elsewhere.
    """
    for element in reversed(elements):
        for part in element.parts:
            if isinstance(part, tuple):
                size = len("".join(part[0].split()))
                element.chars += size
                element.link_chars += size * part[1]
                element.density_sum += size * (not part[1])
        element.tags += element.tag in BLOCKS or element.tag == "a"
        element.link_tags += element.tag == "a"
        if element.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(element.parent, name, getattr(element.parent, name) + getattr(element, name))
    share = elements[0].link_chars / max(elements[0].chars, 1)
    for element in elements:
        chars, links, tags = element.chars, element.link_chars, max(element.tags, 1)
        likely = chars * tags / (max(links, 1) * max(element.link_tags, 1))
        base = log(chars * links / max(chars - links, 1) + share * chars + e)
        element.density = chars / tags * log(e - 1 + likely) / log(e - 1 + base)
        if element.parent:
            element.parent.density_sum += element.density


def path_to_page(element: Element) -> list[Element]:
    """The element and all that it is in, from the inside out."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def article_parts(elements: list[Element]) -> set[Element]:
    """The elements whose whole text is the article's.

    The one with the largest sum of densities, or the article element around it.
    Where a page marks no article, what stands beside the path to the page's body
    belongs to it too if it is as dense as the thinnest element of the path.  An
    article without a main heading gets those of the page.
    """
    path = path_to_page(max(elements, key=lambda x: x.density_sum))
    marked = next((x for tag in ("article", "main") for x in path if x.tag == tag), None)
    top = marked or path[0]
    found = {top}
    if marked is None:
        least = min(x.density for x in path)
        beside = (part for outer in path[1:] for part in outer.parts if isinstance(part, Element))
        found.update(part for part in beside if part not in path and part.chars and part.density >= least)
    inside = {top}
    inside.update(x for x in elements if x.parent in inside)
    headings = {x for x in elements if x.tag == "h1" and x.chars}
    if not headings & inside:
        found |= headings
    return found


def blocks_of(page: Element, chosen: set[Element]) -> list[str]:
    """The text of the chosen elements block by block, in page order."""
    blocks, line = [], []
    waiting: list = [(page, page in chosen)]

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    while waiting:
        part, inside = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, tuple):
            line.append(part[0] if inside else "")
        else:
            inside = inside or part in chosen
            if part.tag in BLOCKS or part in chosen:
                end_block()
                waiting.append((None, inside))
            if part.tag == "br":
                line.append(" ")
            waiting.extend((inner, inside) for inner in reversed(part.parts))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    elements = without_surroundings(parse(html or ""))
    measure(elements)
    return "\n".join(blocks_of(elements[0], article_parts(elements)))


def add_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Replace the column of whole pages by one with their main text.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by line ends.  Missing and empty pages, and pages without an
    article, get an empty text.  A column named as ``output`` is replaced.  No row
    moves between tasks.
    """
    keep = [c for c in pages.columns if c != html]
    return add_from_text(pages, html, f"`{output}` string", lambda: lambda page: (main_text(page),), keep)
