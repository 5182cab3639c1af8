"""Extract listing rows from fetched HTML pages.

Rules of the listing: only the first ``<table id="cont">`` is read and its first ``tr`` is a
header, skipped even when it holds data. A later ``tr`` is a data row when it has at least
two ``td`` cells (nested ones count) and its first cell holds at least two ``a`` elements.
The name is the second link's text and the status the second cell's text, each built from
its text pieces stripped of white space and joined with nothing, entities decoded.

Spark has no HTML parser (``xpath`` rejects ordinary HTML), so each page is parsed with the
standard library's ``html.parser`` inside ``applyInArrow``: pages are dealt over all tasks and
cross the JVM boundary one by one as Arrow, and only the extracted rows come back. The
parser stops as soon as the listing table is closed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Elements that never hold content, so their start tag also closes them.
VOID_ELEMENTS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr",
    "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid",
    "param", "source", "spacer", "track", "wbr",
})
# Elements whose text is not page text (scripts, styles, templates, ruby annotations).
NON_TEXT_CONTAINERS = frozenset({"script", "style", "template", "rt", "rp"})
ROW_GROUPS = frozenset({"tbody", "thead", "tfoot"})

TABLE_ID = "cont"

# The parser runs inside Python workers; shipping this module by value means executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Node:
    __slots__ = ("name", "children")

    def __init__(self, name: str):
        self.name = name
        self.children: list = []


class _PlainRow(_Node):
    """A data row whose name and status are known without a tree of its elements."""

    __slots__ = ("product_name", "status")

    def __init__(self, product_name: str, status: str):
        super().__init__("tr")
        self.product_name = product_name
        self.status = status


class _TableClosed(Exception):
    pass


class _ListingTableParser(HTMLParser):
    """Builds the element tree of the first listing table only.

    End tags close the most recent open element of the same name and everything opened
    after it; an end tag with no open element of that name is ignored. No other element
    is closed implicitly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, _Node | None]] = []
        self.table: _Node | None = None
        self._rows_at = 0  # how many elements are open where the table's rows stand; 0 if their text is no page text
        self._closed_void: dict[str, int] = {}
        self._text: list[str] = []

    # -- text -----------------------------------------------------------------------
    def _flush(self) -> None:
        if not self._text:
            return
        text = "".join(self._text)
        self._text = []
        if self.table is None or not self.open:
            return
        parent = self.open[-1][1]
        if parent is None:
            return
        for name, _ in reversed(self.open):
            if name in NON_TEXT_CONTAINERS:
                return
        parent.children.append(text)

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    # -- elements -------------------------------------------------------------------
    def _start(self, tag: str, attrs) -> _Node | None:
        self._flush()
        parent = self.open[-1][1] if self.open else None
        node = None
        if parent is not None:
            node = _Node(tag)
            parent.children.append(node)
        elif self.table is None and tag == "table":
            ident = None
            for key, value in attrs:
                if key == "id":
                    ident = "" if value is None else value
            if ident == TABLE_ID:
                node = _Node(tag)
                self.table = node
        self.open.append((tag, node))
        if node is not None and node is self.table and not any(name in NON_TEXT_CONTAINERS for name, _ in self.open):
            self._rows_at = len(self.open)
        return node

    def _end(self, tag: str) -> None:
        self._flush()
        if not any(name == tag for name, _ in self.open):
            return
        while self.open:
            name, node = self.open.pop()
            if node is self.table and node is not None:
                raise _TableClosed
            if name == tag:
                return

    def between_rows(self) -> bool:
        """Whether the next element stands directly in the table or in one of its row groups."""
        inside = len(self.open) - self._rows_at
        return self._rows_at > 0 and (inside == 0 or inside == 1 and self.open[-1][0] in ROW_GROUPS)

    def handle_plain_row(self, product_name: str, status: str, images: int) -> None:
        """A whole data row, which leaves the open elements as they were."""
        self._flush()
        self.open[-1][1].children.append(_PlainRow(product_name, status))
        if images:
            self._closed_void["img"] = self._closed_void.get("img", 0) + images

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._end(tag)
            self._closed_void[tag] = self._closed_void.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs)
        self._end(tag)

    def handle_endtag(self, tag):
        # An end tag for a void element already closed by its start tag is dropped.
        if self._closed_void.get(tag):
            self._closed_void[tag] -= 1
            return
        self._end(tag)


# Tokens of plain, well-formed markup: text, a start tag whose attributes are all
# well-formed (quoted values without angle brackets, unquoted values without slashes), an
# end tag, or a doctype. On such tokens the standard parser's events are unambiguous, so
# they can be produced with one regular expression per token; anything else (comments,
# raw-text elements, a stray '<', unusual attribute syntax) sends the whole page to the
# standard parser instead.
_ATTR_VALUE = r"""(?:"[^"<>]*"|'[^'<>]*'|[^\s"'<>=/`]+)"""
_ATTR_NAME = r"[a-zA-Z_:][-a-zA-Z0-9_:.]*"
_FAST_TOKEN = re.compile(
    r"([^<]+)"
    r"|<([a-zA-Z][a-zA-Z0-9]*)((?:\s+" + _ATTR_NAME + r"(?:\s*=\s*" + _ATTR_VALUE + r")?)*)\s*(/?)>"
    r"|</([a-zA-Z][a-zA-Z0-9]*)\s*>"
    r"|<![dD][oO][cC][tT][yY][pP][eE]([^>]*)>")
_FAST_ATTR = re.compile("(" + _ATTR_NAME + r")(?:\s*=\s*(" + _ATTR_VALUE + "))?")
_RAW_TEXT = frozenset({"script", "style"})

# A data row in which every element is closed where it should be. Nearly all rows are like this, and one
# match takes the place of some thirty tokens. Every part is possessive, so a row that differs fails at once.
_ATTRS = rf"(?:\s+{_ATTR_NAME}(?:\s*=\s*{_ATTR_VALUE})?)*+\s*+"
_INLINE = "|".join([r"[^<]++", f"<img{_ATTRS}>",
                    *(rf"<{tag}{_ATTRS}>[^<]*+</{tag}\s*+>" for tag in ("span", "b", "i", "em", "strong"))])
_LINK = rf"<a{_ATTRS}>(?:{_INLINE})*+</a\s*+>"
_CELL = rf"(?:{_INLINE}|{_LINK})*+"
_PLAIN_ROW = re.compile(
    rf"<tr{_ATTRS}>\s*+<td{_ATTRS}>(?:{_INLINE})*+{_LINK}(?:{_INLINE})*+<a{_ATTRS}>((?:{_INLINE})*+)</a\s*+>{_CELL}</td\s*+>"
    rf"\s*+<td{_ATTRS}>({_CELL})</td\s*+>(?:\s*+<td{_ATTRS}>{_CELL}</td\s*+>)*+\s*+</tr\s*+>\s*+")
_TAG = re.compile("<[^>]*>")


def _plain_text(markup: str) -> str:
    """The text of a part of a plain row, pieces stripped and joined as in :func:`_text`."""
    if "<" not in markup:
        return unescape(markup).strip()
    return "".join(unescape(piece).strip() for piece in _TAG.split(markup))


def _tag_attrs(text: str) -> list[tuple[str, str | None]]:
    attrs = []
    for name, value in _FAST_ATTR.findall(text):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        attrs.append((name.lower(), unescape(value) if value else (None if value == "" else value)))
    return attrs


def _fast_feed(builder: _ListingTableParser, html: str) -> bool:
    """Feed ``html`` to ``builder`` token by token; False as soon as a token is not plain
    markup (the builder is then discarded and the page parsed by the standard parser)."""
    pos, end = 0, len(html)
    match = _FAST_TOKEN.match
    while pos < end:
        if html.startswith("<tr", pos) and builder.between_rows():
            row = _PLAIN_ROW.match(html, pos)
            if row is not None:
                builder.handle_plain_row(_plain_text(row[1]), _plain_text(row[2]), html.count("<img", pos, row.end()))
                pos = row.end()
                continue
        m = match(html, pos)
        if m is None:
            return False
        text, start, attrs, closing, end_tag, doctype = m.groups()
        if text is not None:
            builder.handle_data(unescape(text))
        elif start is not None:
            tag = start.lower()
            if tag in _RAW_TEXT:
                return False
            parsed = _tag_attrs(attrs) if tag == "table" else []
            if closing:
                builder.handle_startendtag(tag, parsed)
            else:
                builder.handle_starttag(tag, parsed)
        elif end_tag is not None:
            builder.handle_endtag(end_tag.lower())
        else:
            builder.handle_decl("DOCTYPE" + doctype)
        pos = m.end()
    builder._flush()
    return True


def _descendants(node: _Node, name: str) -> list[_Node]:
    found = []
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, _Node):
            if child.name == name:
                found.append(child)
            stack.extend(reversed(child.children))
    return found


def _text(node: _Node) -> str:
    pieces = []
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            piece = child.strip()
            if piece:
                pieces.append(piece)
        else:
            stack.extend(reversed(child.children))
    return "".join(pieces)


def parse_listing(html: str | None, fast: bool = True) -> tuple[bool, list[tuple[int, str, str]]]:
    """Parse one page: whether it has a listing table, and its ``(row_ord, name, status)``
    rows. ``row_ord`` is the row's 1-based position among the table's rows after the
    header, counting rows that are skipped. ``fast`` tokenizes plain markup directly and
    leaves any other page to the standard parser; both build the same tree."""
    if html is None:
        return False, []
    parser = _ListingTableParser()
    try:
        if not (fast and _fast_feed(parser, html)):
            parser = _ListingTableParser()
            parser.feed(html)
            parser.close()
    except _TableClosed:
        pass
    table = parser.table
    if table is None:
        return False, []
    rows = []
    for ordinal, tr in enumerate(_descendants(table, "tr")[1:], start=1):
        if isinstance(tr, _PlainRow):
            rows.append((ordinal, tr.product_name, tr.status))
            continue
        cells = _descendants(tr, "td")
        if len(cells) < 2:
            continue
        links = _descendants(cells[0], "a")
        if len(links) < 2:
            continue
        rows.append((ordinal, _text(links[1]), _text(cells[1])))
    return True, rows


_PASSTHROUGH = ("page_id", "fetched_on", "url", "fetched_at")
#: Session setting: over how many tasks pages are dealt before they are parsed. Without it Spark chooses.
PARSING_TASKS = "scarcity.parsing.tasks"
#: Extracted rows are passed on in batches of about this many.
ROWS_PER_BATCH = 10_000


def _parse_each(pages: DataFrame, parse, schema: T.StructType) -> DataFrame:
    """The Arrow batches that ``parse`` makes of the pages, which reach it one by one.

    A Python worker so holds a page or two. Without groups Spark fills its batches up to a number of
    bytes, and each worker holds two of them."""
    def parse_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from parse(batches)

    tasks = pages.sparkSession.conf.get(PARSING_TASKS, None)
    dealt = pages.repartition(int(tasks), "page_id") if tasks else pages
    return dealt.groupBy("page_id").applyInArrow(parse_page, schema)


def _extract_batches(batches, passed_on):
    """Rows of each page in turn: one page's text and some ROWS_PER_BATCH rows are held beside the batch."""
    for batch in batches:
        take, out_ord, out_name, out_status = [], [], [], []
        for i, html in enumerate(batch.column("html")):
            for ordinal, name, status in parse_listing(html.as_py())[1]:
                take.append(i)
                out_ord.append(ordinal)
                out_name.append(name)
                out_status.append(status)
            if len(take) >= ROWS_PER_BATCH or (take and i == batch.num_rows - 1):
                index = pa.array(take, pa.int64())
                passed = [batch.column(name).take(index) for name in passed_on]
                yield pa.RecordBatch.from_arrays(
                    passed + [pa.array(out_ord, pa.int64()), pa.array(out_name, pa.string()),
                              pa.array(out_status, pa.string())],
                    names=[*passed_on, "row_ord", "product_name", "status"])
                take, out_ord, out_name, out_status = [], [], [], []


def _stats_batches(batches):
    for batch in batches:
        has_table, counts = [], []
        for html in batch.column("html"):
            found, rows = parse_listing(html.as_py())
            has_table.append(found)
            counts.append(len(rows))
        kept = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in kept]
            + [pa.array(has_table, pa.bool_()), pa.array(counts, pa.int64())],
            names=kept + ["has_table", "rows_extracted"])


def extracted_rows(pages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every data row of every page with the page's attributes:
    ``(page_id, fetched_on, url, fetched_at, row_ord, product_name, status)``, and the columns of
    the page named in ``also``.

    Pages with null html are filtered in the JVM; the page attributes travel in the same
    Arrow batch as the html, so no join is needed to stamp the rows."""
    passed_on = (*_PASSTHROUGH, *also)
    source = pages.where(F.col("html").isNotNull()).select(*passed_on, "html")
    out_schema = T.StructType(
        [source.schema[name] for name in passed_on]
        + [T.StructField("row_ord", T.LongType()), T.StructField("product_name", T.StringType()),
           T.StructField("status", T.StringType())])
    return _parse_each(source, lambda batches: _extract_batches(batches, passed_on), out_schema)


def page_stats(pages: DataFrame) -> DataFrame:
    """Every page's columns except the html, plus whether the html holds a listing table
    and how many data rows it yields. Null html gives no table and no rows."""
    kept = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = T.StructType(kept + [T.StructField("has_table", T.BooleanType()),
                                      T.StructField("rows_extracted", T.LongType())])
    source = pages.select(*[f.name for f in kept], "html")
    return _parse_each(source, _stats_batches, out_schema)


def extract_listing(pages: DataFrame) -> DataFrame:
    """Raw listing rows stamped with the page's date and address, before any cleaning:
    ``(page_id, row_ord, product_name, status, date_scraped, source)``. Nothing is
    dropped or de-duplicated, and empty text stays an empty string."""
    return extracted_rows(pages).select(
        "page_id", "row_ord", "product_name", "status",
        F.col("fetched_on").alias("date_scraped"), F.col("url").alias("source"))
