"""Extraction of listing rows from HTML, on made-up pages."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from scarcity import schemas
from scarcity.operators.feeds import feed_fetch_health, pages_to_snapshots
from scarcity.sources.listing_html import ROWS_PER_BATCH, _extract_batches, _parse_each, extract_listing, parse_listing


def page(rows, head="<tr><th>Name</th><th>Status</th></tr>", table_attrs='id="cont"', before="", after=""):
    return (f"<html><body>{before}<table {table_attrs}>{head}{''.join(rows)}</table>{after}"
            "<p>footer</p></body></html>")


def row(name, status, icon="<img src='i.png'>"):
    return f"<tr><td><a href='/p/1'>{icon}</a><a href='/p/1'>{name}</a></td><td>{status}</td><td>01/02/2023</td></tr>"


def test_basic_row_and_status_padding():
    found, rows = parse_listing(page([row("alpha", " Resolved ")]))
    assert found and rows == [(1, "alpha", "Resolved")]


def test_inline_markup_and_entities():
    _, rows = parse_listing(page([row("Foo <b>Bar</b>", "<span> Currently in Shortage </span>"),
                                  row("A &amp; B", "x"), row("\n   padded  \n", "y")]))
    assert rows == [(1, "FooBar", "Currently in Shortage"), (2, "A & B", "x"), (3, "padded", "y")]


def test_skipped_rows_keep_their_position():
    rows_html = [
        "<tr><td colspan='5'>Section 3</td></tr>",
        "<tr><td><a href='/p/2'>only one link</a></td><td>Currently in Shortage</td></tr>",
        "<tr><th>x</th><th>y</th></tr>",
        row("kept", "Resolved Shortage"),
        "<tr><td><a></a><a>third</a><a>ignored</a></td><td>s</td><td>t</td></tr>",
    ]
    _, rows = parse_listing(page(rows_html))
    assert rows == [(4, "kept", "Resolved Shortage"), (5, "third", "s")]


def test_first_row_is_skipped_even_with_data():
    _, rows = parse_listing(page([row("second", "A")], head=row("first", "A").replace("/p/1", "/p/0")))
    assert rows == [(1, "second", "A")]


def test_only_first_listing_table_is_read():
    html = page([row("one", "A")]) + page([row("two", "A")])
    assert parse_listing(html)[1] == [(1, "one", "A")]


def test_no_table_or_no_html():
    assert parse_listing(None) == (False, [])
    assert parse_listing("<html><div class='notice'>unavailable</div></html>") == (False, [])
    assert parse_listing(page([row("x", "A")], table_attrs='id="other"')) == (False, [])


def test_empty_text_stays_empty():
    _, rows = parse_listing(page([row("", "")]))
    assert rows == [(1, "", "")]


def test_nested_cells_count():
    nested = ("<tr><td><a>i</a><a>outer</a><table><tr><td>n1</td><td>n2</td></tr></table></td>"
              "<td>status</td></tr>")
    _, rows = parse_listing(page([nested]))
    # Cells are searched through all descendants, so the nested table's first cell is the
    # row's second cell; the nested row itself has no links and is skipped.
    assert rows == [(1, "outer", "n1")]


def make_pages(spark, htmls):
    fetched = dt.datetime(2025, 7, 25, 9, 0)
    rows = [(i + 1, 7, "https://listing.example/list", dt.date(2025, 7, 25), fetched + dt.timedelta(minutes=i),
             fetched + dt.timedelta(minutes=i + 1), 200 if h is not None else 503, h)
            for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def test_extract_listing_stamps_rows(spark):
    pages = make_pages(spark, [page([row("alpha", "A"), row("beta", "B")]), None])
    out = extract_listing(pages).orderBy("row_ord").collect()
    assert [(r.page_id, r.row_ord, r.product_name, r.status, r.date_scraped.isoformat(), r.source) for r in out] == [
        (1, 1, "alpha", "A", "2025-07-25", "https://listing.example/list"),
        (1, 2, "beta", "B", "2025-07-25", "https://listing.example/list")]


def test_pages_to_snapshots_first_in_page_order_wins(spark):
    first = page([row("  ALPHA  ", "Resolved"), row("alpha", "Currently in Shortage"), row(" ", "x")])
    second = page([row("Alpha", "Currently in Shortage"), row("beta", "Currently in Shortage")])
    out = pages_to_snapshots(make_pages(spark, [first, second])).orderBy("product_name").collect()
    assert [(r.product_name, r.status, r.page_id, r.row_ord) for r in out] == [
        ("Alpha", "Resolved Shortage", 1, 1), ("Beta", "Currently in Shortage", 2, 2)]


def test_rendered_rows_parse_back(spark):
    names = [f"product {i} o'brel 1ºa" for i in range(50)]
    html = page([row(n.replace("&", "&amp;"), "Currently in Shortage") for n in names])
    _, rows = parse_listing(html)
    assert [r[1] for r in rows] == names


def test_feed_fetch_health_counts(spark):
    htmls = [page([row("a", "A"), row("b", "B")]), None, "<html><p>maintenance</p></html>"]
    health = feed_fetch_health(make_pages(spark, htmls)).first()
    assert (health.pages, health.failed, health.no_table, health.repeat_days, health.late,
            health.rows_extracted) == (3, 1, 1, 1, 0, 2)


# Made-up markup fragments, many of them malformed on purpose, to compare the direct
# tokenizer with the standard parser.
FRAGMENTS = [
    "<tr>", "</tr>", "<td>", "</td>", "<td class=x>", "<TD>", "</TD>", "<a>", "</a>", "<a href='/p/1'>",
    "<a href=/p/2>", "<b>", "</b>", "<span>", "</span>", "<img src='i.png'>", "</img>", "<br/>", "<br>",
    "<table id='cont'>", "<table id=cont>", "<table ID=\"cont\" id='other'>", "<table>", "</table>",
    "<th>", "</th>", "name", " padded ", "\n", "A &amp; B", "&lt;x&gt;", "&nbsp;", "&#233;", "5 < 6",
    "<!-- note -->", "<!-- <tr> -->", "<script>var a = '<td>';</script>", "<style>td{}</style>",
    "<?php x ?>", "<!DOCTYPE html>", "</div>", "<div>", "<p>", "</p>", "<a/>", "<td/>", "</ td>",
    "<a title=\"x>y\">", "<a data-x=a/b>", "<a b c>", "<", ">", "&", "<x y='1' y='2'>", "</>",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_direct_tokenizer_matches_standard_parser(fragments):
    html = "".join(fragments)
    assert parse_listing(html) == parse_listing(html, fast=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(0, 400)), max_size=4))
def test_damaged_rows_match_standard_parser(inserted):
    html = page([row("Foo <b>Bar</b>", "<span> A </span>"), row("A &amp; B", "x"), row("last", "y")])
    for fragment, at in inserted:
        html = html[:at] + fragment + html[at:]
    assert parse_listing(html) == parse_listing(html, fast=False)


def test_extracted_rows_are_passed_on_before_all_pages_are_parsed():
    htmls = [page([row(f"product {i}", "A") for i in range(ROWS_PER_BATCH // 4)])] * 10 + [None, page([])]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(12)), "html": htmls})
    passed = list(_extract_batches([batch], ("page_id",)))
    assert [b.num_rows for b in passed] == [ROWS_PER_BATCH, ROWS_PER_BATCH, ROWS_PER_BATCH // 2]
    assert [i for b in passed for i in b.column("page_id").unique().to_pylist()] == list(range(10))


def test_pages_reach_the_parser_one_by_one(spark):
    pages = spark.range(40).selectExpr("id AS page_id", "repeat('x', 1000) AS html").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"pages": pa.array([batch.num_rows], pa.int64())})

    found = _parse_each(pages, sizes, T.StructType([T.StructField("pages", T.LongType())])).collect()
    assert [r.pages for r in found] == [1] * 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_direct_tokenizer_on_stored_pages(spark, data_dir, scale):
    pages = spark.read.parquet(os.path.join(data_dir, scale, "listing_pages.parquet")).select("html").collect()
    for row in pages:
        assert parse_listing(row.html) == parse_listing(row.html, fast=False)
