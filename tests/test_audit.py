"""Split names, the audit of kept pages and shortage survival on made-up rows."""

import datetime as dt

from scarcity.operators.audit import _cleaned_once
from scarcity import schemas
from scarcity.operators import audit
from tests.test_recovery import A, R, T0, archive, page

D = dt.date


def history(spark, rows):
    return spark.createDataFrame([(i, n, s, d, "https://feed.example/1", T0) for i, (n, s, d) in enumerate(rows)],
                                 schemas.HISTORY)


def test_split_product_names(spark):
    rows = [("Alpha  Beta", A, D(2025, 1, 1)), ("Alpha  Beta", R, D(2025, 1, 1)), ("Gamma", A, D(2025, 1, 1))]
    lines = archive(spark, "2025-01-03", ["alpha beta", " "])
    out = audit.split_product_names(history(spark, rows), lines, page(spark, 1, 0, [("ALPHABETA", A)]))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Alpha  Beta", "Alpha  Beta", 1, D(2025, 1, 1), D(2025, 1, 1)),
        ("Alpha Beta", "Alpha  Beta", 1, D(2025, 1, 3), D(2025, 1, 3)),
        ("Alphabeta", "Alpha  Beta", 1, D(2025, 7, 1), D(2025, 7, 1))]


def test_kept_pages_audit(spark):
    day = D(2025, 7, 1)
    stored = history(spark, [("Same", A, day), ("Changed", A, day), ("Changed", None, day), ("Extra", R, day),
                             ("Elsewhere", A, D(2025, 6, 1))])
    out = audit.kept_pages_audit(page(spark, 1, 0, [("same", A), ("changed", R), ("lost", "")]), stored)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Changed", day, "status", R, A), ("Extra", day, "not_listed", None, R), ("Lost", day, "not_stored", None, None)]


def test_shortage_survival(spark):
    # One shortage resolved after 2 days, one after 4, one still open after 3.
    days = [D(2025, 1, d) for d in range(1, 6)]
    states = {"Two": [A, A, R, None, None], "Four": [A, A, A, A, R], "Open": [None, A, A, A, A]}
    rows = [(n, s, d) for n, each in states.items() for d, s in zip(days, each) if s]
    out = [tuple(r) for r in audit.shortage_survival(history(spark, rows)).orderBy("days").collect()]
    assert [o[:3] for o in out] == [(2, 3, 1), (4, 1, 1)]
    assert abs(out[0][3] - 2 / 3) < 1e-12 and out[1][3] == 0


def test_spellings_are_cleaned_once(spark):
    day = dt.date(2025, 5, 6)
    rows = [(" alpha", day)] * 3 + [(" alpha", None), ("beta", None), (" ", day), (None, day)]
    found = _cleaned_once(spark.createDataFrame(rows, "product_name string, date_scraped date")).collect()
    assert sorted(map(tuple, found)) == [("Alpha", day), ("Beta", None)]
