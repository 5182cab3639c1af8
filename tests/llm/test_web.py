"""URL lists and main text on made-up captures and pages."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from scarcity.llm import main_text, url_lists
from scarcity.llm.page_tree import PageTree

ENTRIES = "list_name string, verdict string, pattern string, action string, listed_at timestamp"


def day(n):
    return dt.datetime(2025, 1, n)


def judged(spark, captures, entries):
    rows = spark.createDataFrame([(i, u, t, "x", 1) for i, (u, t) in enumerate(captures)],
                                 "capture_id long, url string, fetched_at timestamp, pattern string, copy int")
    out = url_lists.judge(rows, spark.createDataFrame(entries, ENTRIES))
    return [(r.blocked, r.pattern, r.lists) for r in sorted(out.collect(), key=lambda r: r.capture_id)]


def test_entries_count_only_while_listed(spark):
    entries = [("spam", "block", "Bad.org", "add", day(5)), ("spam", "block", "bad.org", "remove", day(10)),
               ("spam", "block", "bad.org", "add", day(20)), ("spam", "block", "bad.org", "add", day(20)),
               ("ok", "allow", "www.bad.org/docs", "add", day(1)), ("void", "block", None, "add", day(1)),
               ("once", "block", "gone.org", "add", day(3)), ("once", "block", "gone.org", "remove", day(3))]
    url = "https://user@WWW.bad.org:8080/docs/a?q=1#x"
    assert judged(spark, [("http://bad.org", day(4)), ("http://bad.org/x", day(5)), ("http://a.bad.org", day(10)),
                          ("http://bad.org", day(25)), (url, day(6)), ("http://notbad.org", day(6)), ("http://gone.org", day(4)),
                          (None, day(6)), ("http://bad.org", None), ("no url", day(6))], entries) == [
        (False, None, []), (True, "bad.org", ["spam"]), (False, None, []), (True, "bad.org", ["spam"]),
        (False, "www.bad.org/docs", ["ok", "spam"]), *[(False, None, [])] * 5]


def test_no_lists_and_no_captures(spark):
    assert judged(spark, [("http://a.org/", day(1))], []) == [(False, None, [])]
    assert judged(spark, [], [("spam", "block", "a.org", "add", day(1))]) == []


@pytest.mark.parametrize("most_broadcast", [url_lists.MOST_BROADCAST_BYTES, 0])
def test_verdicts_equal_a_plain_search(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(url_lists, "MOST_BROADCAST_BYTES", most_broadcast)
    chance = random.Random(4)

    def host():
        return ".".join(chance.choices("ab", k=chance.randint(1, 3)) + ["org"])

    def path():
        return "".join("/" + s for s in chance.choices("xy", k=chance.randint(0, 3)))

    captures = [(f"http://{host()}{path()}", day(chance.randint(1, 28))) for _ in range(300)]
    entries = [(chance.choice(["one", "two"]), chance.choice(["block", "allow"]), host() + path(),
                chance.choice(["add", "add", "remove"]), day(chance.randint(1, 28))) for _ in range(150)]

    def plain(url, at):
        place = url.removeprefix("http://")
        active = set()
        for name, verdict, pattern, *_ in entries:
            changes = [(when, action) for n, v, p, action, when in entries if (n, v, p) == (name, verdict, pattern) and when <= at]
            covers = f"{place}/".startswith(pattern + "/") or "/" not in pattern and place.split("/")[0].endswith("." + pattern)
            if covers and changes and max(changes)[1] == "add":
                active.add((len(pattern), verdict == "allow", pattern, name))
        by = max(active, default=(0, True, None))
        return not by[1], by[2], sorted({a[3] for a in active})

    assert judged(spark, captures, entries) == [plain(*c) for c in captures]


def test_a_long_url_has_only_patterns_that_lists_can_hold(spark):
    url = "http://" + "a." * 20000 + "org" + "/x" * 200000
    patterns = url_lists.url_patterns(F.lit(url), [1, 2, 50000], [1, 3, 500000])
    found = spark.range(1).select(F.transform(patterns, lambda p: F.right(p, F.lit(9)))).first()[0]
    assert found == ["org", "a.org", "a.a.org/x", "org/x/x/x"]


def test_deeply_nested_pages_take_linear_time():
    """Half a million open elements: minutes at least if every tag looked through all of them."""
    tree = PageTree("<div>" * 500_000 + "deep<p>end</p>")
    assert [text for _, text in tree.blocks] == ["deep", "end"]


def test_blocks_of_a_page():
    html = ("<title>t</title><body>one <b>bold</b>\n &amp; <i>more<br>text</i><p>two<p>three<script>var a='<p>';</script>"
            "<ul><li>x<li>y</ul><style>p{}</style><select><option>no</select><div><div> </div>z")
    assert [t for _, t in PageTree(html).blocks] == ["one bold & more text", "two", "three", "x", "y", "z"]
    assert PageTree(None).blocks == PageTree("<p> </p><!-- a -->").blocks == []


@pytest.fixture(scope="module")
def model(spark):
    pages = []
    for i in range(60):
        body, menu = f"<p>Long sentence number {i} of the story, with words.</p>" * 2, "<ul><li><a href='/'>go</a></li></ul>" * (i % 3 + 1)
        text = main_text.SEPARATOR.join([f"Long sentence number {i} of the story, with words."] * 2)
        pages.append((f"<nav>{menu}</nav><article>{body}</article><div class='ad'><p>Buy this thing {i} now, it is good.</p></div>"
                      f"<footer>Imprint {i}</footer>", text))
    return main_text.fit(spark.createDataFrame(pages, "html string, text string"), rounds=100)


def test_main_text(spark, model):
    html = ("<nav><ul><li><a href='/'>home</a></li></ul></nav><article><p>What   was told&nbsp;here.</p><p>And here.</p></article>"
            "<div class='ad'><p>Cheap and good things to buy.</p></div><footer>Imprint</footer>")
    pages = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", html, "x")],
                                  "page_id long, url string, html string, text string")
    out = sorted((r.page_id, r.text) for r in main_text.extract(pages, model).collect())
    told = "What was told here.\n\nAnd here."
    assert out == [(1, told), (1, told), (2, ""), (3, "")]
    assert main_text.extract(pages.limit(0), model).count() == 0
