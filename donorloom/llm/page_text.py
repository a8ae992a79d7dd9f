"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes what HTML lets authors leave open; a renderer then walks
the tree and writes all text that is not hidden.  Paragraphs and headings stand
apart, list items get bullets or numbers, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that browsers never show.
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
#: Elements on lines of their own, with the blank lines that set them apart.
BLOCKS = dict.fromkeys("address article aside details div dd dl dt fieldset figcaption figure footer form header hgroup li main nav option section summary search tr".split(), 0)
BLOCKS |= dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
#: What a start tag closes, and the elements that shield what is outside them.
_CELLS, _ROWS = ("td", "th"), ("td", "th", "tr")
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",)),
          "td": (_CELLS, ("tr", "table")), "th": (_CELLS, ("tr", "table")), "tr": (_ROWS, ("table",))}
CLOSES |= dict.fromkeys(("tbody", "thead", "tfoot"), ((*_ROWS, "tbody", "thead", "tfoot"), ("table",)))
_SCOPE = ("td", "th", "table", "button")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_SPAN = re.compile(r"\s*([0-9]{1,4})")
_MARKUP = re.compile(r"<[a-zA-Z/!?]")
#: A start tag up to its end, which no quoted value hides.
_WHOLE_TAG = re.compile(r"""<[a-zA-Z](?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["']))|[^=>])*+>""")
_COMMENT_END = re.compile("--!?>")
#: Longer lines of a cell push the cells beside them and do not widen their column.
WIDEST_COLUMN = 60


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []

    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in HIDDEN or "hidden" in a or bool(_UNSEEN.search(a.get("style") or ""))

    def columns(self) -> int:
        """How many columns a table cell covers."""
        span = _SPAN.match(self.attributes.get("colspan") or "")
        return max(1, min(1000, int(span[1]))) if span else 1


class TreeBuilder(HTMLParser):
    """Builds :attr:`root`; end tags without a start are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", {})
        self.open = [self.root]
        self.counts: Counter[str] = Counter()

    def close_from(self, depth: int) -> None:
        self.counts.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def close_up_to(self, tags: tuple[str, ...], shields: tuple[str, ...]) -> None:
        """Close the outermost open element of ``tags`` that no shield encloses."""
        if not any(self.counts[tag] for tag in tags):
            return
        found = 0
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                found = depth
            elif tag in shields:
                break
        if found:
            self.close_from(found)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS and tag not in ("option", "tr"):
            self.close_up_to(("p",), _SCOPE)
        if tag in CLOSES:
            self.close_up_to(*CLOSES[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.counts[tag]:
            return
        shields = () if tag == "table" else _SCOPE
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_from(depth)
                return
            if self.open[depth].tag in shields:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def updatepos(self, i, j):
        return j

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def parse_comment(self, i, report=1):
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else -1

    def read(self, html: str) -> None:
        """Build the tree of a whole page.  As in browsers, a tag or comment that never ends hides what follows."""
        while html:
            self.rawdata = ""
            self.feed(html)
            if self.cdata_elem or not _MARKUP.match(self.rawdata):
                self.handle_data(unescape(self.rawdata))
                return
            tag = _WHOLE_TAG.match(self.rawdata)  # one that the parser cannot read is left out
            html = self.rawdata[tag.end():] if tag else ""


class Lines:
    """Text under layout: white space collapses, blocks start lines, and blank
    lines come only between two blocks with text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.indent, self.marker = "", "", ""
        self.parts: list[str] = []
        self.gap, self.space = 0, False

    def text(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self._end()
                self._put(line)
            return
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            self._put((" " if self.space and self.parts else "") + words.rstrip(" "))
            self.space = words[-1] == " "

    def _put(self, text: str) -> None:
        if text and not self.parts:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            self.parts.append(self.marker or self.indent)
            self.marker = ""
        if text:
            self.parts.append(text)

    def _end(self) -> None:
        self.lines.append("".join(self.parts).rstrip())
        self.parts, self.space = [], False

    def block(self, gap: int = 0) -> None:
        if self.parts:
            self._end()
        self.gap, self.space = max(self.gap, gap), False

    def finish(self) -> list[str]:
        self.block()
        return self.lines


def aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lines of a table from its rows of cells, each the cell's lines and the columns it covers.

    All cells of a column begin at one place, or two blanks after longer text before them."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            own = max((len(x) for x in lines if len(x) <= WIDEST_COLUMN), default=0) if span == 1 else 0
            widths[column] = max(widths.get(column, 0), own)
            column += span
    columns = sorted(widths)
    begins = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    out = []
    for row in rows:
        parts: list[list[str]] = [[] for _ in range(max((len(lines) for lines, _ in row), default=0))]
        ends, column = [-2] * len(parts), 0
        for lines, span in row:
            for k, text in enumerate(lines):
                if text:
                    gap = max(begins[column], ends[k] + 2) - max(ends[k], 0)
                    parts[k].append(" " * gap + text)
                    ends[k] = max(ends[k], 0) + gap + len(text)
            column += span
        out += ["".join(x) for x in parts]
    return out


def render(root: Element) -> str:
    """The visible text below ``root``.  Elements are entered and left from one
    list, so that no depth of nesting is too much."""
    out, outer, tables, lists, kept = Lines(), [], [], [], 0
    todo: list[tuple[bool, Element | str]] = [(True, root)]
    while todo:
        entering, node = todo.pop()
        if isinstance(node, str):
            out.text(node, kept > 0)
            continue
        tag = node.tag
        if entering:
            if node.hidden():
                continue
            todo.append((False, node))
            todo.extend((True, child) for child in reversed(node.children))
        step = 1 if entering else -1
        if tag == "br" and entering:
            out.text("\n", True)
        if tag in BLOCKS:
            out.block(BLOCKS[tag] if not (tag in ("ul", "ol", "menu") and len(lists) > (not entering)) else 0)
        if tag in ("pre", "textarea"):
            kept += step
        elif tag in ("ul", "ol", "menu"):
            lists.append([tag, 0]) if entering else lists.pop()
        elif tag == "li":
            if entering:
                kind = lists[-1] if lists else ["ul", 0]
                kind[1] += 1
                outer.append(out.indent)
                out.marker = out.indent + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                out.indent = " " * len(out.marker)
            else:
                out.indent, out.marker = outer.pop(), ""
        elif tag == "table":
            if entering:
                tables.append([])
            else:
                for line in aligned(tables.pop()):
                    out.text(line, True)
                    out.block()
                out.block(1)
        elif tag == "tr" and tables and entering:
            tables[-1].append([])
        elif tag in _CELLS and tables:
            if entering:
                outer.append((out, lists))
                out, lists = Lines(), []
            else:
                cell = out.finish()
                out, lists = outer.pop()
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append((cell, node.columns()))
    return "\n".join(out.finish())


def visible_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.read(html or "")
    return render(builder.root)


def page_texts(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the column ``html_column`` replaced by the page's visible
    text, empty for null and empty pages.  Pages of any length are read whole."""
    names = [text_column if c == html_column else c for c in pages.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column {text_column!r} is already there")
    position = pages.columns.index(html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[position] = pa.array([visible_text(x) for x in columns[position].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{n}` {f.dataType.simpleString()}" for n, f in zip(names, pages.schema))
    return pages.withColumn(html_column, F.col(html_column).cast("string")).mapInArrow(extract, schema)
