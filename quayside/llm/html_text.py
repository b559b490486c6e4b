"""The visible text of web pages, laid out as a browser shows it.

Tags build the tree of open elements, with the end tags that HTML lets authors leave out. Elements without a
layout of their own write straight into the flow around them, so their depth costs nothing; list items,
quotes, preformatted text and table cells are laid out by themselves and then placed.
"""

from __future__ import annotations

import html
import re
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|</([a-z][^\s/>]*+)[^>]*+(?:>|\Z)"
    r"""|<([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?""")
#: Attributes without either of these names conceal nothing.
CONCEALING = re.compile("hidden|style", re.IGNORECASE)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
#: A declaration of a style; semicolons in quotes and brackets do not end it.
DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*+"|'[^']*+'|\([^)]*+\))++""")
IMPORTANT = re.compile(r"\s*!\s*important\s*$")
SPAN = re.compile(r"\s*(\d{1,3})")
FIRST = re.compile(r"\s*(-?\d{1,9})")
BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and elements that are never shown.
RAW = set("script style textarea title noembed noframes iframe xmp".split())
UNSEEN = set("script style title template noscript noembed noframes iframe datalist object audio video canvas svg math".split())
#: Blocks that start and end a line, and those with an empty line around them.
LINES = set("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main nav option section summary tbody td tfoot th thead tr".split())
PARAGRAPHS = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = LINES | PARAGRAPHS
OWN_LAYOUT = set("li blockquote pre td th table".split())
#: What a start tag ends if it is open, and the elements beyond which it ends nothing.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
} | {part: ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")}


def _attributes(source: str) -> dict[str, str]:
    """The attributes of a start tag by name; of several with one name the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _concealed(source: str) -> bool:
    """Whether the attributes of a start tag hide its element."""
    if not CONCEALING.search(source):
        return False
    attributes = _attributes(source)
    if "hidden" in attributes:
        return True
    styles: dict[str, tuple[bool, str]] = {}
    for declaration in DECLARATION.findall(COMMENT.sub("", attributes.get("style", "").lower())):
        name, _, value = declaration.partition(":")
        plain = IMPORTANT.sub("", value)
        told = (plain != value, plain.strip())
        if told[0] or not styles.get(name.strip(), told)[0]:
            styles[name.strip()] = told
    shown = (False, "")
    return styles.get("display", shown)[1] == "none" or styles.get("visibility", shown)[1] in ("hidden", "collapse")


class Element:
    """An open element. ``flow`` holds text, gaps (1: new line, 2: empty line) and finished lines."""

    __slots__ = ("tag", "attributes", "flow", "shown", "kept", "rows", "items")

    def __init__(self, tag: str, attributes: str, flow: list, shown: bool = True, kept: bool = False):
        self.tag, self.attributes, self.flow, self.shown, self.kept = tag, attributes, flow, shown, kept
        self.rows: list[list[tuple[list[str], int]]] = []
        first = FIRST.match(_attributes(attributes).get("start", "")) if tag == "ol" else None
        self.items = int(first[1]) if first else 1


def _lines(flow: list) -> list[str]:
    """Lay out a flow: blanks collapse, and of adjacent gaps the larger counts."""
    lines: list[str] = []
    text: list[str] = []
    gap = 0

    def put(new: list[str]) -> None:
        nonlocal gap
        if lines and gap > 1:
            lines.append("")
        lines.extend(new)
        gap = 1

    for part in [*flow, 1]:
        if isinstance(part, str):
            text.append(part)
            continue
        told = [line.strip(" ") for line in re.sub(" +", " ", "".join(text)).split("\n")]
        text.clear()
        if any(told):
            put(told if told[-1] else told[:-1])
        if isinstance(part, int):
            gap = max(gap, part)
        elif part:
            put(part)
    return lines


def _table(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Cells in columns of equal width; a cell over several columns widens none of them."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), *map(len, lines), 0)
            column += span
    shown = []
    for row in rows:
        padded, column = [], 0
        for lines, span in row:
            width = sum(widths.get(column + i, 0) for i in range(span)) + 2 * (span - 1)
            padded.append((lines, width))
            column += span
        for line in zip_longest(*(lines for lines, _ in padded), fillvalue=""):
            shown.append("  ".join(cell.ljust(width) for cell, (_, width) in zip(line, padded)).rstrip())
    return shown


class Page:
    """Builds a page's tree of open elements and lays out what closes."""

    def __init__(self) -> None:
        self.open = [Element("", "", [])]

    def start(self, tag: str, attributes: str) -> None:
        self._end_implied(tag)
        if tag == "br":
            self.open[-1].flow.append("\n")
        elif tag in BLOCKS:
            self.open[-1].flow.append(1 + (tag in PARAGRAPHS))
        if tag in VOID:
            return
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.start("tr", "")
        around = self.open[-1]
        shown = around.shown and tag not in UNSEEN and not _concealed(attributes)
        flow = around.flow if shown and tag not in OWN_LAYOUT else []
        self.open.append(Element(tag, attributes, flow, shown, around.kept or tag == "pre"))
        if tag == "tr" and shown and (table := self._table()):
            table.rows.append([])

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag == "table"), None)

    def _end_implied(self, tag: str) -> None:
        ended, beyond = ENDS.get(tag, (set(), set()))
        if ended:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth].tag
                if name in beyond:
                    break
                if name in ended:
                    self._close(depth)
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth].tag
                if name == "p":
                    self._close(depth)
                if name in BLOCKS:
                    break

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag``; one that is not open, or lies outside a table, closes nothing."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if name == tag:
                self._close(depth)
                return
            if name == "table":
                return

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            tag, around = element.tag, self.open[-1]
            if not element.shown:
                continue
            if tag in ("td", "th"):
                span = SPAN.match(_attributes(element.attributes).get("colspan", ""))
                cell = (_lines(element.flow) or [""], max(1, int(span[1])) if span else 1)
                if table := self._table():
                    table.rows[-1].append(cell)
                else:
                    around.flow.append(cell[0])
            elif tag == "table":
                around.flow.append(_lines(element.flow))
                around.flow.append(_table([row for row in element.rows if row]))
            elif tag == "li":
                mark = "- "
                if around.tag == "ol":
                    mark, around.items = f"{around.items}. ", around.items + 1
                first, *rest = _lines(element.flow) or [""]
                around.flow.append([(mark + first).rstrip(), *(" " * len(mark) + line if line else "" for line in rest)])
            elif tag == "blockquote":
                around.flow.append([f"  {line}".rstrip() for line in _lines(element.flow)])
            elif tag == "pre":
                told = "".join(x if isinstance(x, str) else "\n".join(x) if isinstance(x, list) else "\n" for x in element.flow)
                around.flow.append([line.rstrip() for line in told.strip("\n").split("\n")])
            if tag in BLOCKS:
                around.flow.append(1 + (tag in PARAGRAPHS))

    def text(self, value: str) -> None:
        if value:
            inner = self.open[-1]
            inner.flow.append(html.unescape(value if inner.kept else BLANKS.sub(" ", value)))


def visible_text(source: str) -> str:
    """The text that a browser would show for an HTML page, in lines."""
    page, at = Page(), 0
    while at < len(source):
        found = TAG.search(source, at)
        if not found:
            page.text(source[at:])
            break
        page.text(source[at : found.start()])
        at = found.end()
        if found[1]:
            page.end(found[1].lower())
        elif found[2]:
            tag = found[2].lower()
            page.start(tag, found[3])
            if tag in RAW:
                close = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(source, at)
                stop = close.start() if close else len(source)
                page.text(source[at:stop])
                at = stop
    page._close(1)
    return "\n".join(_lines(page.open[0].flow)).replace("\xa0", " ")


def shown_text(page: Column | str) -> Column:
    """The visible text of HTML pages; a null page has none and stays null."""

    def show(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else visible_text(x) for x in column.to_pylist()], pa.string())

    return F.arrow_udf(show, "string")(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return read_table(spark, tables_dir, "pages").select("page_id", "url", shown_text("html").alias("text"))
