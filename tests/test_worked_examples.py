"""Small made-up tables with the rows that each query must return, worked out by hand."""

import datetime as dt

import pytest

from scarcity import schemas
from scarcity.operators import alerts, archive, cleaning, dashboard, feeds, history, snapshots

A, R, OLD, X = "Currently in Shortage", "Resolved Shortage", "Resolved", "Discontinued"
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 4)
AT = dt.datetime(2025, 1, 9, 12)
NEW, SOLVED = "nueva_escasez", "escasez_resuelta"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([
        (1, "Alpha", A, D1, "u", AT), (2, "Beta", A, D1, None, AT), (3, "Alpha", A, D2, "u", AT), (4, "Beta", R, D2, "u", AT),
        (5, "Beta", A, D2, "u", dt.datetime(2025, 1, 8)), (6, "Gamma", None, D2, "v", AT), (7, "Alpha", f" {A} ", D3, "u", AT),
        (8, "Beta", A, D3, "u", AT), (9, "Gamma", R, D3, "v", AT), (10, "Delta", X, D3, "v", AT)], schemas.HISTORY)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        (1, "Beta", SOLVED, "m", D2), (2, "Beta", SOLVED, "m", D2), (3, "Alpha", NEW, "m", D2), (4, "Alpha", SOLVED, None, D3)], schemas.ALERTS)


@pytest.fixture(scope="module")
def lines(spark):
    one, two, copy = (f"shortages_f{i}_2025-01-0{d}.csv" for i, d in ((1, 2), (2, 2), (3, 5)))
    early, late = dt.datetime(2025, 1, 2, 23), dt.datetime(2025, 1, 8, 1)
    return spark.createDataFrame([
        (one, 2, " alpha ", OLD, "2025-01-02", "u", early), (one, 2, " alpha ", OLD, "2025-01-02", "u", early),
        (one, 3, "ALPHA", A, "2025-01-02", "u", early), (one, 4, "zeta", None, "2025/01/02", "u", early),
        (two, 2, "alpha", R, "2025-01-02", "v", early), (two, 3, "gamma", None, "2025-01-02", "v", early),
        (copy, 2, "alpha", A, "2025-01-05", "v", late), (copy, 3, "  ", A, "2025-01-05", "v", late)], schemas.ARCHIVE_LINES)


def test_counts_and_headlines(stored, log):
    assert rows(dashboard.row_count(stored, log)) == [("medical_products", 10), ("alert_log", 4)]
    assert rows(history.active_count_latest(stored)) == [(1, D3)]  # the padded status is another text
    assert rows(history.active_count_latest(stored.where("status IS NULL"))) == []
    assert rows(history.active_count_on(stored, D1)) == [(2,)] and rows(history.active_count_on(stored, "2025-01-03")) == [(0,)]
    assert rows(history.active_trend(stored)) == [(D1, 2), (D2, 2), (D3, 2)]
    assert rows(dashboard.kpi_summary(stored, log)) == [(2, 1, 10, 4)]


def test_timelines_and_feeds(stored, log):
    assert rows(history.product_history(stored, "Gamma")) == [("Gamma", None, D2), ("Gamma", R, D3)]
    assert rows(history.product_history(stored)) == [("Beta", A, D1), ("Beta", R, D2), ("Beta", A, D2), ("Beta", A, D3)]
    assert sorted(rows(snapshots.snapshot_on(stored, D2))) == [("Alpha",), ("Beta",), ("Gamma",)]
    assert rows(snapshots.snapshot_on(stored, D3, R)) == [("Gamma",)]
    assert [r[0] for r in rows(dashboard.history_feed(stored))] == [7, 8, 10, 9, 3, 4, 5, 6, 1, 2]
    assert [r[0] for r in rows(dashboard.alerts_feed(log))] == [4, 3, 1, 2]
    assert sorted(r[0] for r in rows(cleaning.dedupe_keep_first(stored))) == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_lines_as_typed_rows(spark, stored, lines):
    typed = sorted((r.file_name[:12], r.line_no, r.product_name, r.date_scraped) for r in cleaning.typed_archive_lines(lines).collect())
    assert typed[:4] == [("shortages_f1", 2, " alpha ", D2)] * 2 + [("shortages_f1", 3, "ALPHA", D2), ("shortages_f1", 4, "zeta", None)]
    batch = spark.createDataFrame([("Alpha", "2025-01-02", 1, "x"), ("Beta", "2 Jan", 2, "y")], "product_name string, date_scraped string, n int, Source string")
    shaped = cleaning.conform_columns(batch)
    assert shaped.columns == ["product_name", "status", "date_scraped", "source"]
    assert rows(shaped) == [("Alpha", None, D2, None), ("Beta", None, None, None)]
    batch = spark.createDataFrame([("Alpha", D2), ("Alpha", dt.date(2025, 1, 3)), ("Beta", None)], "product_name string, date_scraped date")
    assert rows(archive.unloaded_rows(batch, stored)) == [("Alpha", dt.date(2025, 1, 3))]


def test_preview_shows_the_newest_pages_first_rows(spark):
    def page(number, day, names):
        html = "".join(f"<tr><td><a>i</a><a>{n}</a></td><td>{A}</td></tr>" for n in names)
        at = dt.datetime.combine(day, dt.time(9)) - dt.timedelta(minutes=number)
        return (number, 1, "u", day, at, at, 200, f"<table id='cont'><tr><th>h</th></tr>{html}</table>")
    pages = spark.createDataFrame([page(1, D1, ["old"]), page(2, D2, ["b", "a"]), page(3, D2, ["c", " ", "b"])], schemas.LISTING_PAGES)
    assert rows(feeds.snapshot_preview(pages)) == [("C", A, D2), ("B", A, D2), ("A", A, D2)]
    assert rows(feeds.snapshot_preview(pages, 1)) == [("C", A, D2)]


def test_alert_log_against_the_history(stored, log):
    assert sorted(rows(alerts.daily_alert_counts(log))) == [(D2, SOLVED, 2, 1), (D2, NEW, 1, 1), (D3, SOLVED, 1, 1)]
    # The history supports one alert: Beta was in shortage on the first date and has a resolved row on the second.
    assert rows(alerts.detect_alerts_all_dates(stored).select("product_name", "alert_type", "triggered_at")) == [("Beta", SOLVED, D2)]
    found = {(r.product_name, r.alert_type, r.triggered_at, r.issue) for r in alerts.alert_log_reconcile(stored, log).collect()}
    assert found == {("Beta", SOLVED, D2, "repeated"), ("Alpha", NEW, D2, "unexpected"), ("Alpha", SOLVED, D3, "unexpected")}


def test_history_reports(stored):
    assert sorted(rows(history.history_quality_report(stored))) == [(D1, 2, 2, 0, 0, 0, 1), (D2, 4, 3, 1, 0, 1, 0), (D3, 4, 4, 0, 2, 0, 0)]
    found = {r[0]: r[1:] for r in rows(history.product_presence_summary(stored))}
    assert found["Beta"] == (D1, D3, 3, 3, 1, A) and found["Gamma"] == (D2, D3, 2, 0, 1, R) and found["Delta"] == (D3, D3, 1, 0, 0, X)


def test_archive_reports(stored, lines):
    assert rows(archive.conflicting_duplicates(lines)) == [("Alpha", D2, 3, 2, R)]
    assert rows(archive.late_arrivals(lines)) == [("shortages_f3_2025-01-05.csv", dt.datetime(2025, 1, 8, 1), dt.date(2025, 1, 5), 3, 2)]
    assert rows(archive.feed_overlap(lines)) == [("Alpha", 2, D2, dt.date(2025, 1, 5))]
    assert sorted(rows(archive.archive_vs_history_diff(lines, stored))) == [
        ("Alpha", D2, "status", R, A), ("Beta", D2, "only_history", None, A)]
