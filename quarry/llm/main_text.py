"""The main text of web pages, by rules over their blocks in two passes.

A page is cut into blocks at the tags that start or end a paragraph, heading,
list item and the like. Blocks inside menus, footers, adverts, forms, comments
and other page furniture are known by tag or by class and id names. The first
pass decides the others by what they hold: mostly links means furniture, many
words with enough stop words among them means running text. Short blocks and
those without stop words stay open. In the second pass an open block takes the
label of the nearest decided neighbour, where a block behind the end of a
container counts as farther away than one beside it.

Where a page marks its article, only what lies inside the mark can be main text,
and both ends of the mark count as neighbours that are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import ids_and_texts, map_texts
from quarry.session import read_table

#: A comment, declaration or tag. All parts are possessive and run to the end of
#: the page where their own end is missing, so that any page takes linear time.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+)(?:>|\Z)""",
    re.DOTALL,
)
MARKS = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page.
RAW = frozenset("script style noscript template iframe textarea title svg canvas select".split())
#: Elements that start and end a block. Those of LEAVES hold one block and need no end tag.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li td th caption summary legend figcaption pre option".split())
CONTAINERS = frozenset(
    "div section article main header footer nav aside form ul ol dl table thead tbody tfoot tr blockquote figure "
    "details fieldset dialog menu address center hgroup button".split()
)
BLOCKS = LEAVES | CONTAINERS | {"hr", "body", "html", "head"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words of class and id names, that mark page furniture.
FURNITURE = frozenset("footer nav aside form menu dialog button header".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommended widget toolbar pagination "
    "pager copyright disclaimer comment comments commentlist respond replies disqus feedback".split()
)
#: Names of wrappers that may also hold the article, as in "layout-sidebar-right".
WRAPPER_NAMES = frozenset("header nav navbar menu sidebar banner footer ads notice cookie consent widget overlay".split())

#: Frequent function words of six languages; running text is full of them.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as be this at by from or have not but they which "
    "der die das und ist von zu den mit sich des auf für nicht ein eine im dem es auch als wird "
    "le la les de du des et est un une dans pour que qui sur pas plus par au il elle ne se avec "
    "el los las del y en una por con para es no su al lo como más se ha "
    "o os da do em um uma não com il di che è per non sono della".split()
)
MIN_WORDS = 10
MIN_STOP_WORDS = 0.1
MAX_LINKS = 0.5
#: Each container boundary between two blocks makes them so many blocks farther apart.
BOUNDARY_DISTANCE = 3


@dataclass(slots=True)
class Block:
    """One block: its text, the part of it in links, and where it stands.

    ``mark`` is 2 inside an article, 1 inside the main element and 0 elsewhere;
    ``place`` grows by one for each block and more for each container boundary.
    """

    text: str
    links: float
    furniture: bool
    heading: bool
    mark: int
    place: int

    def label(self) -> bool | None:
        """First pass: True for running text, False for furniture, None for neither."""
        if self.furniture or (self.links > MAX_LINKS and not self.heading):
            return False
        words = self.text.lower().split(" ")
        if len(words) >= MIN_WORDS and sum(map(STOP_WORDS.__contains__, words)) >= MIN_STOP_WORDS * len(words):
            return True
        return None


class _Page:
    """Collects the blocks of one page while its markup goes by."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = self.heading = self.leaf_furniture = False
        self.open: list[tuple[str, int, int]] = []  # element, furniture (0 no, 1 by a wrapper's name, 2 yes), mark
        self.count = Counter()
        self.place = 0
        self.articles = 0

    def text(self, piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            self.pieces.append(piece)
            self.linked += len(piece) if self.in_link else 0

    def flush(self) -> None:
        joined = "".join(self.pieces)
        text = " ".join(joined.split())
        if text:
            _, furniture, mark = self.open[-1] if self.open else ("", 0, 0)
            self.place += 1
            self.blocks.append(Block(text, self.linked / len(joined), furniture > 0 or self.leaf_furniture,
                                     self.heading, mark, self.place))
        self.pieces, self.linked = [], 0

    def tag(self, name: str, end: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not end
        elif name == "br":
            self.pieces.append(" ")
        elif name in BLOCKS:
            self.flush()
            self.heading = not end and name in HEADINGS
            self.leaf_furniture = False
            if name in CONTAINERS:
                self.place += BOUNDARY_DISTANCE
                self.in_link = self.in_link and not end
                self.close(name) if end else self.enter(name, attributes)
            elif not end and name in LEAVES and attributes:
                self.leaf_furniture = bool(FURNITURE_NAMES & marks_of(attributes)[0])

    def enter(self, name: str, attributes: str) -> None:
        names, roles = marks_of(attributes) if attributes else (frozenset(), "")
        _, furniture, mark = self.open[-1] if self.open else ("", 0, 0)
        main = name == "main" or roles == "main"
        article = name == "article" or "articlebody" in roles
        found = names & FURNITURE_NAMES
        if main or (article and not found and not self.articles and furniture < 2):
            furniture = 0
        elif name in FURNITURE and not (name == "header" and mark):
            furniture = max(furniture, 1 if name == "form" else 2)
        elif found and not (mark and found <= {"header", "banner"}):
            furniture = max(furniture, 1 if found <= WRAPPER_NAMES else 2)
        self.articles += article and not furniture
        self.open.append((name, furniture, 2 if article else max(mark, int(main))))
        self.count[name] += 1

    def close(self, name: str) -> None:
        """Ends the innermost element of that name and all that are open inside it; a stray end tag does nothing."""
        while self.count[name]:
            last = self.open.pop()[0]
            self.count[last] -= 1
            if last == name:
                break


def marks_of(attributes: str) -> tuple[frozenset[str], str]:
    """The words of an element's class and id names, and its role or property, in lower case."""
    names, roles = [], ""
    for kind, value in MARKS.findall(attributes):
        if kind.lower() in ("class", "id"):
            names += [w.lower() for w in NAME_WORDS.findall(value)]
        else:
            roles += value.strip("\"' ").lower()
    return frozenset(names), roles


def blocks_of(html: str) -> list[Block]:
    """The non-empty blocks of a page in order."""
    page, at = _Page(), 0
    while True:
        found = MARKUP.search(html, at)
        if not found:
            page.text(html[at:])
            page.flush()
            return page.blocks
        page.text(html[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name in RAW and not found["end"] and not found["attributes"].endswith("/"):
            closing = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE).search(html, at)
            at = closing.start() if closing else len(html)
        elif name:
            page.tag(name, bool(found["end"]), found["attributes"])


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that are main text, by both passes."""
    mark = max((b.mark for b in blocks if not b.furniture), default=0)
    # A title may stand in front of the article, inside the main element.
    inside = [b for b in blocks if b.mark == mark or (b.mark and b.heading)] if mark else blocks
    labels = [b.label() for b in inside]
    if mark:  # the mark itself says what the page's furniture inside it is not
        first, last = (True, inside[0].place - 1), (True, inside[-1].place + 1)
        decided = [None if b.furniture else x for b, x in zip(inside, labels)]
    elif True not in labels:
        return [b for b, x in zip(inside, labels) if x is None]
    else:
        first = last = None
        decided = labels

    def nearest(order: range, edge: tuple[bool, int] | None) -> dict[int, tuple[bool, int] | None]:
        seen, out = edge, {}
        for i in order:
            out[i] = seen
            if decided[i] is not None:
                seen = decided[i], inside[i].place
        return out

    before = nearest(range(len(inside)), first)
    after = nearest(range(len(inside) - 1, -1, -1), last)
    kept = []
    for i, (block, label) in enumerate(zip(inside, labels)):
        if label is None:
            sides = [after[i]] if block.heading and after[i] else [x for x in (before[i], after[i]) if x]
            # The nearest decides; of two at the same distance, main text does.
            label = min(sides, key=lambda x: (abs(x[1] - block.place), not x[0]))[0]
        if label:
            kept.append(block)
    return kept


def main_text(html: str) -> str:
    """The main text of a page, one line for each block."""
    return "\n".join(block.text for block in main_blocks(blocks_of(html)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(doc_id, text): the main text of each whole page, under the page's id.

    Character references are decoded and white space in a block becomes one
    space; blocks are joined by line breaks. Null and empty pages, and pages
    that hold nothing but furniture, give an empty text; plain text without
    markup is one block and stays. Repeated rows and ids stay. Other columns are
    not read. A page is parsed in one pass, in time and memory proportional to
    its length.
    """
    def compute():
        return lambda texts: [pa.array([main_text(t.decode()) for t in texts], pa.string())]

    return map_texts(ids_and_texts(pages, id_col, html_col), compute, "text string")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page beside its address."""
    pages = read_table(spark, data_dir, "pages").select(
        F.struct("page_id", "url").alias("page"), "html")
    texts = extract_main_text(pages, "page")
    return texts.select("doc_id.page_id", "doc_id.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
