"""The main text of web pages, found by scoring the tree of blocks.

Every paragraph, that is any block without blocks in it, has points for its
length and commas and passes them up: all to the block around it, half to the
next, and so on. A block's score is what reaches it, less the share of its text
that is links. The best block and those of its siblings that read like text are
kept, without the parts in them that are marked as menus, notices, forms and
the like.

Each page is handled by itself, in time that grows with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.textarrays import text_slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td textarea tfoot th
    thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that are part of one paragraph or list item even with other blocks in them.
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "caption", "figcaption", "legend", "summary"}
ARTICLES = ("article", "main")
#: Elements whose content is never shown as text.
HIDDEN = frozenset("applet audio canvas embed iframe math noembed noframes noscript object script style svg template title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are not part of an article, whatever they hold.
APART = frozenset("aside button dialog footer menu nav optgroup option search select textarea".split())
#: Words in an element's class, id or role that say the same, unless the element holds the article.
MARKS = frozenset("""ad ads adsense advert advertisement adverts advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager
    pagination paywall popup promo promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription toolbar widget""".split())
#: Words that mark comments of readers, which may be articles of their own.
COMMENTS = frozenset("comment comments commentlist disqus discussion replies respond".split())
#: What an element ends when it begins: open elements of the first kind, if none of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMA = re.compile("[,\u060c\uff0c\u3001]")
#: So many characters are worth one point, as is a comma.
POINT_CHARACTERS = 100
#: A sibling of the best block stays with this share of its score.
SIBLING_SHARE = 0.2
#: Blocks with several links and more than this share of text in them are menus.
LINK_SHARE, MENU_LINKS = 0.5, 3


class Block:
    """A block element with sums over its own text, and after scoring over all text in it."""

    __slots__ = ("tag", "parent", "mark", "length", "linked", "links", "points", "score", "holds", "single")

    def __init__(self, tag: str, parent: int, mark: str = ""):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.length = self.linked = self.links = 0
        self.points = self.score = 0.0
        self.single = True
        #: Whether an article, and whether a main heading lies in it.
        self.holds = [tag in ARTICLES and mark != "never", tag == "h1"]

    @property
    def is_menu(self) -> bool:
        return self.links >= MENU_LINKS and self.linked > LINK_SHARE * self.length


class Page(HTMLParser):
    """Reads a page into ``blocks``, parents first, and ``texts``: runs of text with the block of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.texts, self.open = [Block("", 0)], [], [0]
        self.words: list[str] = []
        self.hidden: list[str] = []
        self.in_link, self.linked, self.links = False, 0, 0
        last = html.rfind("<")
        cut_off = html[last + 1:last + 2].isalpha() or html[last + 1:last + 2] in ("/", "!", "?")
        self.feed(html[:last] if last >= 0 and cut_off and ">" not in html[last:] else html)
        self.close()
        self.end_text()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # web pages have no such sections

    def end_text(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            block = self.blocks[self.open[-1]]
            block.length += len(text)
            block.linked += min(self.linked, len(text))
            block.links += self.links
            block.points += 1 + len(COMMA.findall(text)) + len(text) / POINT_CHARACTERS
            self.texts.append((self.open[-1], text))
        self.words, self.in_link, self.linked, self.links = [], False, 0, 0

    def end_open(self, tags: Iterable[str], within: Iterable[str]) -> None:
        """End the nearest open element among ``tags`` and all in it, if none of ``within`` comes first."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.blocks[self.open[depth]].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BLOCKS:
            self.end_text()
            if self.blocks[self.open[-1]].tag == "p" or tag in HEADINGS and self.blocks[self.open[-1]].tag in HEADINGS:
                self.open.pop()
            if tag in ENDS:
                self.end_open(*ENDS[tag])
                if tag == "tr":  # a cell was left open, so its row was too
                    self.end_open({"tr"}, {"table"})
            if tag != "hr":
                self.blocks[self.open[-1]].single = False
                self.blocks.append(Block(tag, self.open[-1], mark_of(tag, attrs)))
                self.open.append(len(self.blocks) - 1)
        elif tag == "br":
            self.words.append(" ")
        elif tag == "a":
            self.in_link = True
            self.links += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:  # a slash only ends foreign elements such as drawings
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
        elif tag in BLOCKS:
            self.end_text()
            if tag == "p":
                self.end_open({"p"}, BLOCKS - {"p"})
            elif tag not in ("body", "html"):  # what follows these still belongs to the page
                self.end_open(HEADINGS if tag in HEADINGS else {tag}, {"table"} - {tag})
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def mark_of(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """How an element is marked: ``never`` part of an article, ``header``, ``aside`` (unless it holds the article) or not at all."""
    values = dict(attrs)
    if tag in APART or "hidden" in values or values.get("aria-hidden") == "true":
        return "never"
    if tag in ("html", "body"):
        return ""
    names = {w.lower() for key in ("class", "id", "role") for w in WORD.findall(values.get(key) or "")}
    if names & COMMENTS:
        return "never"
    if tag == "header" or "header" in names and tag not in PARAGRAPHS:
        return "header"
    return "aside" if tag == "form" or names & MARKS and tag not in ARTICLES else ""


def dropped_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks their marks, or those around them, exclude. In an article's own header the headings stay."""
    for block in reversed(blocks[1:]):
        if block.mark != "never":
            above = blocks[block.parent].holds
            above[:] = above[0] or block.holds[0], above[1] or block.holds[1]
    essential = 0 if blocks[0].holds[0] else 1  # pages without an article element are known by their main heading
    inside, header, apart = ([False] * len(blocks) for _ in range(3))
    for k, block in enumerate(blocks[1:], 1):
        up, titled = block.parent, block.mark == "header"
        inside[k] = inside[up] or block.tag in ARTICLES
        holds = block.holds[essential] and not (titled and essential)
        own = titled and inside[up]
        header[k] = (header[up] or own) and block.tag not in HEADINGS
        apart[k] = apart[up] or block.mark == "never" or block.mark != "" and not holds and not own
    return [x or y for x, y in zip(header, apart)]


def main_text(html: str) -> str:
    """The blocks of the main text in page order, with an empty line between them."""
    page = Page(html)
    blocks, dropped = page.blocks, dropped_blocks(page.blocks)
    for k in range(len(blocks) - 1, -1, -1):
        block = blocks[k]
        if dropped[k]:
            block.length = block.linked = block.links = 0
            continue
        own = block.points if block.single or block.tag in PARAGRAPHS else 0
        reached = block.score + block.points - own
        if k:
            above = blocks[block.parent]
            above.length, above.linked, above.links = above.length + block.length, above.linked + block.linked, above.links + block.links
            above.score += own + reached / 2
        block.score = reached * (1 - block.linked / block.length) if block.length else 0.0
    best = max(range(len(blocks)), key=lambda k: -1 if dropped[k] else blocks[k].score)
    k = best
    while k and blocks[k].tag not in ARTICLES:
        k = blocks[k].parent
    best = k or best  # an article is taken whole
    whole = blocks[best].tag in ARTICLES
    within = [False] * len(blocks)
    for k, block in enumerate(blocks):
        within[k] = (k == best or within[block.parent] and (whole or not block.is_menu)
                     or k > 0 and best > 0 and block.parent == blocks[best].parent and is_part(block, blocks[best], k < best))
    return "\n\n".join(text for k, text in page.texts if within[k] and not dropped[k])


def is_part(block: Block, best: Block, before: bool) -> bool:
    """Whether a sibling of the best block belongs to the text: one of its kind, or a title or prose beside an unnamed block."""
    if best.tag in ARTICLES and block.tag != best.tag or block.is_menu:
        return False
    return block.score >= SIBLING_SHARE * best.score or block.tag in HEADINGS and before or block.tag == "p" and block.linked <= LINK_SHARE * block.length


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, _ in text_slices([batch], batch.num_columns - 1):
            texts = [main_text(html or "") for html in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=part.schema.names)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: Sequence[str] = ("page_id", "url"), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``pages``, with the main text of its page in ``text_column``.

    Blocks of text come in page order with an empty line between them; in a
    block, character references are decoded and white space is one space. The
    text is empty for NULL, empty and textless pages, and never NULL. Repeated
    rows are read each. ``keep`` must not name ``text_column``.
    """
    rows = pages.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{html_column}`").cast("string").alias(text_column))
    return rows.mapInArrow(_texts, rows.schema)
