"""The main text of web pages by line-block distribution.

A page is cut into blocks, the lines a reader sees. Markup, scripts and
comments are stripped; blocks inside page furniture (menus, headers, footers,
sidebars, notices, adverts, forms, reader comments) become blank. Text
lengths are summed over a window that slides along the lines. Where the sum
rises from nothing a passage surges, where it falls back to nothing it dives.
The passage with the most text is the article, short lines within it included.
An element marked as the article stands apart from what surrounds it, also
inside furniture, and an element named as furniture that holds most of the
page's text is a wrapper around it, not furniture. Furniture between blocks of
one text does not end a passage, and sibling parts of an article are joined.
Within an article some names leave open whether a part is furniture: "related"
may be a list of links or the related work. There the text decides: the part
stays if its lines surge like those of the article around it.

Defined results: a null or empty page, and one without text, give the empty
string; of passages equally long the first is taken; an unclosed element ends
with the element around it or with the page.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3  # lines in a block; fewer blank lines than this do not end a passage

# Comments, declarations, elements whose content is no text, and tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)/?>""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("nav header footer aside form button select dialog menu".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
# Words of class names and ids that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header footer sidebar aside widget related recommended share sharing social newsletter subscribe signup cookie "
    "cookies consent notice notices alert popup modal overlay comment comments discussion disqus replies login form".split()
)
# Those of them that parts of an article's text are named with too.
OPEN_WORDS = set("related recommended share sharing social discussion form header footer navigation menu".split())
# Words that mark a class name as describing the page's layout, such as "with-sidebar".
LAYOUT_WORDS = set("with without has no main content layout".split())
ARTICLES = ("article", "main")
TEXT_BLOCKS = set("h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption center".split())
PLAIN = set("div section table thead tbody tr td th".split())  # text blocks too if they have neither class nor id
MENUS = set("nav menu select button".split())
# Words that mark what is said about the article or the site, at any length.
REMARKS = set("comment comments discussion disqus replies cookie cookies consent".split())
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


def is_furniture(tag: str, attributes: str, in_article: bool = False) -> bool:
    """Whether an element is page furniture by its tag, role, class or id.

    A header within the article holds its title. An article within another is
    a reader's comment if its class says so; otherwise articles are never furniture.
    """
    if tag in FURNITURE:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("html", "body", "main") or (tag == "article" and not in_article):
        return False
    named = FURNITURE_WORDS - OPEN_WORDS if in_article else FURNITURE_WORDS
    return has_name(attributes, named, FURNITURE_ROLES) or bool(HIDDEN.search(attributes))


def has_name(attributes: str, named: set[str], roles: set[str]) -> bool:
    """Whether a class name or id holds one of the words ``named``, or the role is one of ``roles``."""
    for name, *values in NAMED.findall(attributes):
        for token in "".join(values).split():
            words = {w.lower() for w in WORDS.findall(token)}
            if words & (roles if name.lower() == "role" else named) and not words & LAYOUT_WORDS:
                return True
    return False


class Element:
    """An element of a page, with what it and the elements in it hold."""

    __slots__ = ("tag", "attributes", "parent", "prose", "titles", "remark", "articles", "around", "depth", "article", "furniture", "open", "first_line", "last_line")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.prose = 0  # characters outside links
        self.titles = int(tag == "h1")
        self.remark = tag in ARTICLES and is_furniture(tag, attributes, in_article=True)  # such as a reader's comment
        self.articles = int(tag in ARTICLES and not self.remark)
        self.around = parent.around + parent.articles if parent else 0  # articles that this element lies in
        self.depth = parent.depth + 1 if parent else 0
        self.article: Element | None = None  # the article it belongs to
        self.furniture = False
        self.open: Element | None = None  # the part of an article around it whose name leaves open what it is
        self.first_line, self.last_line = math.inf, -1  # of its text blocks


def parse(html: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """The elements of a page, itself first, and its lines with the element each stands in."""
    page = Element("", "", None)
    elements, open_elements = [page], [page]
    lines: list[tuple[str, Element]] = []
    line: list[str] = []
    in_link = False

    def add(text: str) -> None:
        line.append(text)
        if not in_link:
            open_elements[-1].prose += len(text.strip())

    def end_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append((text, open_elements[-1]))

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if not tag or tag in INLINE:
            continue
        end_line()
        in_link = False
        if m[2]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), None)
            if depth:
                del open_elements[depth:]
        elif tag not in VOID and tag != "p":
            elements.append(Element(tag, m[4], open_elements[-1]))
            open_elements.append(elements[-1])
    add(html[at:])
    end_line()
    return elements, lines


def holds_the_page(element: Element, page: Element) -> bool:
    """Whether an element named as furniture is a wrapper around the page's text.

    It is if it has most of the text and no article lies beside it. Menus are
    never wrappers. Comments and notices can outweigh a short article, so they
    must have the title too.
    """
    if element.tag in MENUS or 2 * element.prose <= page.prose or page.articles > element.around + element.articles:
        return False
    words = {w.lower() for _, *values in NAMED.findall(element.attributes) for w in WORDS.findall("".join(values))}
    return element.titles > 0 or not words & REMARKS


def place(elements: list[Element]) -> None:
    """Finds the article each element belongs to, and whether it is furniture.

    An article inside furniture is one of its own, unless its name marks it as furniture too.
    """
    page = elements[0]
    for e in elements[1:]:
        e.article, e.furniture, e.open = e.parent.article, e.parent.furniture, e.parent.open
        if e.tag in ARTICLES and (e.furniture or e.article is None):
            if not (e.furniture and e.remark):
                e.article, e.furniture, e.open = e, False, None
        elif not e.furniture and is_furniture(e.tag, e.attributes, e.article is not None):
            e.furniture = not holds_the_page(e, page)
        elif e.article is not None and e.open is None and has_name(e.attributes, OPEN_WORDS, set()):
            e.open = e


def passages(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """Line ranges from each surge of the windowed text length to the next dive."""
    found, start = [], None
    for i in range(len(lengths) + 1):
        block = sum(lengths[i : i + window])
        if start is None and block:
            start = i
        elif start is not None and not block:
            found.append((start, i))
            start = None
    return found


def density(lengths: list[int], window: int = WINDOW) -> list[float]:
    """The mean text length of a line in each window that slides along the lines."""
    blocks = (lengths[i : i + window] for i in range(max(len(lengths) - window, 0) + 1))
    return [sum(block) / max(len(block), 1) for block in blocks]


def without_sparse_parts(lines: list[tuple[str, Element]], article: list[int]) -> list[int]:
    """An article's lines without the openly named parts in which the text never surges.

    It surges where a window's lines are at least a quarter as long as is usual
    in the rest of the article. Parts that are mostly links are left out too.
    """
    parts: dict[Element | None, list[int]] = {None: []}
    for i in article:
        parts.setdefault(lines[i][1].open, []).append(len(lines[i][0]))
    usual = density(parts.pop(None))
    least = sum(usual) / len(usual) / 4
    sparse = {part for part, lengths in parts.items() if max(density(lengths)) < least or 2 * part.prose <= sum(lengths)}
    return [i for i in article if lines[i][1].open not in sparse]


def is_text_block(element: Element) -> bool:
    """Whether an element is part of the text of its parent, not a section with a name."""
    return element.tag in TEXT_BLOCKS or (element.tag in PLAIN and not kind(element)[1])


def kind(element: Element) -> tuple[str, str]:
    """What parts of one text have in common: the tag with its class, or its id if it has none."""
    names = {name.lower(): "".join(values) for name, *values in NAMED.findall(element.attributes)}
    return element.tag, names.get("class") or names.get("id", "")


def same_text(lines: list[tuple[str, Element]], i: int, j: int) -> bool:
    """Whether two lines lie in text blocks, or parts of one kind, of the same parent element.

    What stands between two text blocks of a parent, such as a caption, is of their text.
    """
    (_, a), (_, b) = lines[i], lines[j]
    ways: tuple[list, list] = [], []  # from each line up to the closest element around both
    while a is not b:
        if a.depth >= b.depth:
            ways[0].append(a)
            a = a.parent
        else:
            ways[1].append(b)
            b = b.parent
    if a.tag not in ("", "html", "body") and a.first_line <= i and j <= a.last_line:
        return True
    first, second = ([kind(e) for e in way if not is_text_block(e)] for way in ways)
    return first == second


def extract(html: str | None) -> str:
    """The main text of one page, its lines joined by single spaces."""
    elements, lines = parse(html or "")
    for e in reversed(elements[1:]):
        e.parent.prose += e.prose
        e.parent.titles += e.titles
        e.parent.articles += e.articles
    place(elements)
    for i, (_, e) in enumerate(lines):
        if not e.furniture:
            e.first_line, e.last_line = min(e.first_line, i), i
    for e in reversed(elements[1:]):
        if e.last_line >= 0 and is_text_block(e):
            e.parent.first_line = min(e.parent.first_line, e.first_line)
            e.parent.last_line = max(e.parent.last_line, e.last_line)

    # Numbers of the lines in each article, and of those outside, where None is a blank line.
    articles: dict[Element, list[int]] = {}
    outside: list[int | None] = []
    before, blanks = None, 0  # the last line outside, and how many of furniture came since
    for i, (_, e) in enumerate(lines):
        if e.article is None and e.furniture:
            blanks += 1
        elif e.article is None:
            if blanks and (before is None or not same_text(lines, before, i)):
                outside += [None] * min(blanks, WINDOW)
            outside.append(i)
            before, blanks = i, 0
        elif not e.furniture:
            if e.article not in articles:
                outside += [None] * WINDOW
            articles.setdefault(e.article, []).append(i)

    articles = {article: without_sparse_parts(lines, numbers) for article, numbers in articles.items()}
    lengths = [0 if i is None else len(lines[i][0]) for i in outside]
    found = [[i for i in outside[a:b] if i is not None] for a, b in passages(lengths)] + list(articles.values())
    longest = max(sorted(found), key=lambda part: sum(len(lines[i][0]) for i in part), default=[])
    if longest and (article := lines[longest[0]][1].article):
        parts = [a for a in articles if a.parent is article.parent and a.remark == article.remark]
        longest = [i for a in parts for i in articles[a]]
    return " ".join(lines[i][0] for i in longest)


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """The main text of each page's HTML."""
    return pd.Series([extract(html) for html in pages], dtype=object)
