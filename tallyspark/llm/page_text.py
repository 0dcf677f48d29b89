"""Plain text of web pages, laid out as a reader sees it.

A page becomes a tree with the end tags that HTML lets authors leave out.  Walking the tree skips
what is not shown and writes the rest: blocks on their own lines, lists with marks and indents,
tables with aligned columns.  The walk keeps its own stacks, so deeply nested pages are no problem.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import ship_package
from tallyspark.sources.tables import read

#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never shown, and those that are not shown inside a drawing.
UNSEEN = frozenset("head script style template noscript title canvas audio video iframe object datalist".split())
UNDRAWN = frozenset("desc metadata defs symbol clippath mask pattern marker".split())
#: Elements that may stand in a head; any other one, or text, begins the body.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements with a blank line around them, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | frozenset("div section article aside header footer nav main address form fieldset li dt dd figcaption details summary body html center legend caption".split())
#: Elements that begin a new line without being blocks: choices, fields and the labels of a drawing.
LINES = BLOCKS | frozenset("select option optgroup textarea text".split())
#: Elements whose line breaks and spaces count.
AS_IS = frozenset(("pre", "textarea"))
#: What a start tag ends if it is still open, and the elements that keep it from looking further up.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
            "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
            **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
            **{block: ({"p"}, {"td", "th", "table", "li", "div"}) for block in BLOCKS - {"li", "dt", "dd", "body", "html", "caption"}}}
#: A table with a wider column than this is written cell by cell.
WIDEST_COLUMN = 60

_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in UNSEEN or bool(a) and ("hidden" in a or bool(_HIDDEN.search(a.get("style") or "")))


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; unknown end tags are passed over."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:  # its end tag was left out
            self.open.pop()
        ended, limits = ENDED_BY.get(tag, ((), ()))
        at = len(self.open) - 1
        last = None
        while ended and at > 0 and self.open[at].tag not in limits:
            if self.open[at].tag in ended:
                last = at
            at -= 1
        if last is not None:
            del self.open[last:]
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot", "body"):
                return  # an end tag inside a cell can't close what is around the table

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _SPACES.sub("", data):
            self.open.pop()
        self.open[-1].children.append(data)


class Flow:
    """Lines of text under way: white space runs into one space, blocks break lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank = False
        self.indent, self.mark = "", ""

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self.parts.append(first)
            for line in rest:
                self.end_line(tidy=False)
                self.parts.append(line)
        else:
            text = _SPACES.sub(" ", text)
            if text.startswith(" ") and (not self.parts or self.parts[-1].endswith(" ")):
                text = text[1:]
            if text:
                self.parts.append(text)

    def end_line(self, blank: bool = False, tidy: bool = True) -> None:
        line = "".join(self.parts)
        line = line.strip(" ") if tidy else line.rstrip()
        self.parts = []
        if line:
            self.add([line])
        self.blank |= blank

    def add(self, lines: list[str]) -> None:
        """Append finished lines, after the blank line that is due."""
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        for line in lines:
            self.lines.append(((self.indent[:len(self.indent) - len(self.mark)] + self.mark if self.mark else self.indent) + line).rstrip())
            self.mark = ""


def _laid_out(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table: columns aligned if they are narrow enough, else cell after cell."""
    columns = max(map(len, rows), default=0)
    widths = [max((len(line) for row in rows if k < len(row) for line in row[k]), default=0) for k in range(columns)]
    if max(widths[:-1], default=0) > WIDEST_COLUMN:
        return [line for row in rows for cell in row for line in cell]
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip())
    return lines


def visible_text(html: str) -> str:
    """All text that a page shows, laid out in lines."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    flows, tables, lists, drawings = [Flow()], [], [], 0
    steps: list[tuple[object, bool, bool]] = [(builder.root, False, False)]  # node, whether it ends here, whether white space counts
    while steps:
        node, ends, as_is = steps.pop()
        flow = flows[-1]
        if isinstance(node, str):
            flow.write(node, as_is)
            continue
        tag = node.tag
        if not ends:
            if node.hidden() or drawings and tag in UNDRAWN:
                continue
            drawings += tag == "svg"
            if tag == "br":
                flow.end_line()
                continue
            if tag in LINES:
                flow.end_line(blank=tag in SPACED and not (lists and tag in ("ul", "ol")))
            if tag in ("ul", "ol"):
                lists.append([tag, int(s) if (s := node.attributes.get("start") or "1").isdecimal() and len(s) < 10 else 1, flow.indent])
            elif tag == "li":
                kind, number, indent = lists[-1] if lists else ("ul", 1, flow.indent)
                flow.mark = f"{number}. " if kind == "ol" else "- "
                flow.indent = indent + " " * len(flow.mark)
                if lists:
                    lists[-1][1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                flows.append(Flow())
            steps.append((node, True, as_is))
            as_is |= tag in AS_IS
            steps += [(child, False, as_is) for child in reversed(node.children)]
        elif tag in ("td", "th") and tables:
            flow.end_line()
            flows.pop()
            if not tables[-1]:
                tables[-1].append([])
            span = node.attributes.get("colspan") or "1"
            tables[-1][-1] += [flow.lines] + [[] for _ in range(min(int(span), 1000) - 1 if span.isdecimal() and len(span) < 9 else 0)]
        else:
            drawings -= tag == "svg"
            if tag in LINES:
                flow.end_line(blank=tag in SPACED and not (len(lists) > 1 and tag in ("ul", "ol")), tidy=tag not in AS_IS)
            if tag == "table":
                if lines := [line for line in _laid_out(tables.pop()) if line]:
                    flow.blank = True
                    flow.add(lines)
                    flow.blank = True
            elif tag in ("ul", "ol"):
                flow.indent, flow.mark = lists.pop()[2], ""
            elif tag == "li":
                flow.indent, flow.mark = lists[-1][2] if lists else "", ""
    while len(flows) > 1:
        inner = flows.pop()
        inner.end_line()
        flows[-1].add(inner.lines)
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of each page: page_id, text.

    NULL and empty pages give empty text, repeated rows equal texts; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    id_type = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("page_id"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(_render, f"page_id {id_type}, text string"))


def texts_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of the whole ``pages`` table."""
    return page_texts(read(spark, tables, "pages", "page_id", "html"))
