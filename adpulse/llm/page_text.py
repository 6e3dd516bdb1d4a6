"""Visible text of web pages, laid out in lines as a browser would show it.

Tags open and close elements on a stack, with the implied end tags of HTML. Each open cell, and the page
itself, gathers its text in a flow of lines. Closing a table turns its cells into aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s\"'/>=][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
# Only tags with one of these words can hide or show their element.
MAY_HIDE = re.compile("hidden|style", re.I)
# Parts of an inline style that can hold any text, and the declarations that decide what is shown.
STYLE_TEXT = re.compile(r"/\*.*?(?:\*/|\Z)|\"[^\"]*\"|'[^']*'|\((?:\"[^\"]*\"|'[^']*'|[^)\"'])*\)", re.S)
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z -]*[a-z])\s*(!\s*important)?\s*(?=;|$)", re.I)
NUMBER = re.compile(r"\s*(\d{1,9})")
# Elements whose content is not markup, and of them those that are never shown.
RAW = {"script", "style", "textarea", "title", "xmp"}
HIDDEN = {"script", "style", "title", "template", "noscript", "head", "datalist", "iframe", "object"}
# Elements of drawings and formulas that hold notes or parts for later use.
FOREIGN = {"svg", "math"}
FOREIGN_HIDDEN = {"annotation", "annotation-xml", "clippath", "defs", "desc", "marker", "mask", "metadata", "pattern", "symbol"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks, with the blank lines that set them apart.
BLOCKS = {
    **dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure"), 1),
    **dict.fromkeys(
        "address article aside body caption center dd details div dt fieldset figcaption footer form header hr html"
        " legend li main nav optgroup option section summary text".split(),
        0,
    ),
}
# A start tag ends open elements of these kinds, up to the nearest element that bounds the search.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
CELL_GAP = "  "


def _attributes(rest: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _showing(rest: str) -> tuple[bool, bool | None]:
    """Whether a start tag removes its element from the page, and the visibility it declares, if any.

    A declared ``display`` outweighs the ``hidden`` attribute, as in browsers.
    """
    if not MAY_HIDE.search(rest):
        return False, None
    own = _attributes(rest)
    declared = sorted(SHOWING.findall(STYLE_TEXT.sub(" ", own.get("style", ""))), key=lambda x: x[2] != "")
    style = {name.lower(): value.lower() for name, value, _ in declared}
    hidden = "hidden" in own and own["hidden"].strip().lower() != "until-found"
    removed = style["display"] == "none" if "display" in style else hidden
    return removed, {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility", ""))


class Flow:
    """Lines of text: white space is folded, and blocks start new lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank = 0
        self.indent, self.mark = 0, ""

    def text(self, text: str) -> None:
        folded = re.sub(r"[ \t\n\r\f]+", " ", text)
        if folded and (folded != " " or self.parts):
            self.parts.append(folded)

    def line(self, keep_space: bool = False) -> None:
        """End the current line, if it holds anything."""
        text = "".join(self.parts)
        text = text.rstrip() if keep_space else re.sub(" +", " ", text).strip(" ")
        self.parts = []
        if text:
            self._add(text)

    def _add(self, text: str) -> None:
        if self.lines:
            self.lines += [""] * self.blank
        self.blank = 0
        before = " " * max(0, self.indent - len(self.mark)) + self.mark
        self.lines.append(before + text)
        self.mark = ""

    def block(self, blank: int) -> None:
        self.line()
        self.blank = max(self.blank, blank)

    def verbatim(self, text: str) -> None:
        """Text of a ``pre`` element, line by line."""
        first, *others = text.replace("\r\n", "\n").split("\n")
        self.parts.append(first)
        for line in others:
            if "".join(self.parts).strip():
                self.line(keep_space=True)
            else:
                self.parts = []
                self.blank += bool(self.lines)
            self.parts.append(line)


def _table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Cells side by side, each column as wide as its widest line."""
    widths: list[int] = []
    for row in rows:
        for k, cell in enumerate(row):
            widths[k:] = widths[k:] or [0]
            widths[k] = max([widths[k], *map(len, cell)])
    lines = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            cells = [(cell[n] if n < len(cell) else "").ljust(width) for cell, width in zip(row, widths, strict=False)]
            lines.append(CELL_GAP.join(cells).rstrip())
    return lines


class Page:
    """The open elements of a page and the flows they write to."""

    def __init__(self) -> None:
        self.open: list[str] = []
        # Visibility of the page and of each open element; an element inside an invisible one can be visible.
        self.visible = [True]
        self.flows = [Flow()]
        self.tables: list[list[list[list[str]]]] = []
        self.lists: list[int | None] = []
        self.hidden_from: int | None = None
        self.pre = 0

    def text(self, text: str) -> None:
        if self.hidden_from is None and self.visible[-1] and text:
            flow = self.flows[-1]
            flow.verbatim(unescape(text)) if self.pre else flow.text(unescape(text))

    def start(self, tag: str, rest: str) -> bool:
        """Open an element, and tell whether it can have content."""
        if tag in ENDS:
            self._close_kinds(*ENDS[tag])
        elif tag in BLOCKS and "p" in self.open[-8:]:
            self._close_kinds({"p"}, {"td", "th", "table", "li", "div", *FOREIGN})
        removed, visible = _showing(rest) if rest else (False, None)
        removed = removed or tag in HIDDEN or (tag in FOREIGN_HIDDEN and not FOREIGN.isdisjoint(self.open))
        if self.hidden_from is None:
            self._show(tag, rest, removed)
        if tag in VOID:
            return False
        self.open.append(tag)
        self.visible.append(self.visible[-1] if visible is None else visible)
        if self.hidden_from is None and removed:
            self.hidden_from = len(self.open)
        if rest.endswith("/") and not FOREIGN.isdisjoint(self.open):
            self._close()
            return False
        return True

    def _show(self, tag: str, rest: str, removed: bool) -> None:
        flow = self.flows[-1]
        if tag == "br":
            if flow.parts:
                flow.line(keep_space=bool(self.pre))
            else:
                flow.blank += bool(flow.lines)
        elif tag in BLOCKS:
            flow.block(BLOCKS[tag] if not (tag in ("ul", "ol") and self.lists) else 0)
        if tag in VOID or removed:
            return
        if tag in ("ul", "ol"):
            start = NUMBER.match(_attributes(rest).get("start", ""))
            self.lists.append((int(start[1]) if start else 1) if tag == "ol" else None)
            flow.indent += 3 if tag == "ol" else 2
        elif tag == "li" and self.lists:
            number = self.lists[-1]
            flow.mark = "- " if number is None else f"{number}. "
            self.lists[-1] = None if number is None else number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(Flow())
        elif tag == "pre":
            self.pre += 1

    def end(self, tag: str) -> None:
        if tag == "p" and "p" not in self.open:
            self.flows[-1].block(1)
        elif tag in self.open:
            edge = tag not in ("table", "td", "th", "tr") and max(
                (k for k, x in enumerate(self.open) if x in ("td", "th")), default=-1
            )
            if edge is False or tag in self.open[edge + 1 :]:
                while self._close() != tag:
                    pass

    def _close_kinds(self, kinds: set[str], bounds: set[str]) -> None:
        """Close the elements down to the outermost one of these kinds inside the nearest bound."""
        place = len(self.open)
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k] in bounds:
                break
            if self.open[k] in kinds:
                place = k
        while len(self.open) > place:
            self._close()

    def _close(self) -> str:
        tag = self.open.pop()
        self.visible.pop()
        if self.hidden_from is not None:
            if len(self.open) < self.hidden_from:
                self.hidden_from = None
            return tag
        flow = self.flows[-1]
        if tag in ("td", "th") and len(self.flows) > 1:
            flow.line()
            self.flows.pop()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(flow.lines)
        elif tag == "table" and self.tables:
            for line in _table_lines(self.tables.pop()):
                flow._add(line)
            flow.block(1)
        elif tag in BLOCKS:
            flow.line(keep_space=tag == "pre")
            if tag in ("ul", "ol") and self.lists:
                flow.indent -= 2 if self.lists.pop() is None else 3
            flow.block(BLOCKS[tag] if not (tag in ("ul", "ol") and self.lists) else 0)
            if tag == "pre":
                self.pre -= 1
            if tag == "li":
                flow.mark = ""
        return tag


def visible_text(html: str | None) -> str:
    """All text that a page shows, in lines."""
    page, place = Page(), 0
    html = html or ""
    while found := MARKUP.search(html, place):
        page.text(html[place : found.start()])
        place = found.end()
        if tag := found["tag"]:
            tag = tag.lower()
            if found["end"]:
                page.end(tag)
                continue
            if page.start(tag, found["rest"]) and tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
                page.text(html[place : close.start() if close else len(html)])
                page.end(tag)
                place = close.end() if close else len(html)
    page.text(html[place:])
    while page.open:
        page._close()
    page.flows[0].line()
    return "\n".join(page.flows[0].lines)


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Render each page's whole HTML: ``page_id, text``, one row per input row.

    ``pages`` needs ``page_id`` and ``html``; other columns are ignored. A null or empty page has an empty
    text. Scripts, styles, the head and elements hidden by attribute or inline style are left out. A
    drop-down list shows all its options.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for begin in range(0, rows.num_rows, 256):
                part = rows.slice(begin, 256)
                texts = pa.array([visible_text(x.as_py()) for x in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), texts], ["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("html").cast("string").alias("html")).mapInArrow(render, f"page_id {kind}, text string")
