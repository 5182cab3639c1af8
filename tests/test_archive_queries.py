"""Archive queries on made-up archive lines from two feeds."""

import datetime as dt

from scarcity import schemas
from scarcity.operators import archive as ar
from scarcity.plans.jobs import backfill_archive_on
from scarcity.plans.store import ShortageStore

A, R = "Currently in Shortage", "Resolved Shortage"


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def feed_file(feed, day, landed, entries, source="https://feed.example/x", suffix=""):
    return [(f"shortages_f{feed}_{day}{suffix}.csv", i + 2, n, s, day, source, landed)
            for i, (n, s) in enumerate(entries)]


def test_feed_disagreement(spark):
    t = dt.datetime(2025, 5, 6, 9)
    rows = (feed_file(1, "2025-05-06", t, [("alpha", A), ("beta", A), ("alpha", R), ("gamma", None)])
            # The second feed's old delivery is superseded by its copy landing later.
            + feed_file(2, "2025-05-06", t, [("alpha", A), ("beta", A)], source=None)
            + feed_file(2, "2025-05-06", t + dt.timedelta(hours=3),
                        [("ALPHA ", R), ("beta", A), ("gamma", A)], source=None, suffix=" (1)"))
    out = sorted(tuple(r) for r in ar.feed_disagreement(lines(spark, rows)).collect())
    assert out == [("Alpha", dt.date(2025, 5, 6), 2, 2, 1, 1), ("Gamma", dt.date(2025, 5, 6), 2, 2, 1, 0)]


def test_comparison_with_history_on_odd_rows(spark):
    t, day = dt.datetime(2025, 5, 6, 9), dt.date(2025, 5, 6)
    twice = feed_file(2, "2025-05-06", t, [("beta", A), ("gamma", None), (None, A), (" BETA", R)], source=None)
    rows = (feed_file(1, "2025-05-06", t, [("alpha", A)])
            # The file's later copy counts, although none of its lines is valid.
            + feed_file(1, "2025-05-06", t + dt.timedelta(hours=3), [(" ", A)], suffix=" (1)")
            + twice + twice + feed_file(1, "2025-05-07", t, [("not stored", A)])
            + [("undated.csv", 2, "delta", A, "2025-05-06", None, t), ("undated.csv", 3, "echo", A, "06.05.2025", None, t)])
    history = spark.createDataFrame([
        (i, n, s, d, None, t) for i, (n, s, d) in enumerate([
            ("Alpha", A, day), ("Beta", R, day), ("Beta", A, day), ("Gamma", None, day), (None, R, day),
            ("Not Listed", A, dt.date(2025, 5, 8)), ("Undated", A, None)])], schemas.HISTORY)
    found = {tuple(r) for r in ar.archive_vs_history_diff(lines(spark, rows), history).collect()}
    assert found == {("Alpha", day, "only_history", None, A), ("Beta", day, "status", A, A),
                     ("Delta", day, "only_archive", A, None), (None, day, "only_history", None, R)}


def test_latest_delivery_wins_ties_to_smaller_name(spark):
    t = dt.datetime(2025, 5, 6, 9)
    rows = (feed_file(3, "2025-05-06", t, [("one", A)], suffix=" (1)")
            + feed_file(3, "2025-05-06", t, [("two", A)]))
    kept = ar.latest_delivery_lines(lines(spark, rows)).collect()
    # "... (1).csv" sorts before "....csv": a space precedes a dot.
    assert [r.product_name for r in kept] == ["one"]


def test_backfill_counts_repeated_lines_once(spark, tmp_path):
    t = dt.datetime(2025, 5, 6, 9)
    rows = feed_file(1, "2025-05-06", t, [("alpha", A), ("ALPHA", R), (" ", A)])
    store = ShortageStore(spark, str(tmp_path))
    first = backfill_archive_on(store, lines(spark, rows + rows)).collect()
    assert [tuple(r) for r in first] == [(dt.date(2025, 5, 6), 3, 1, 1, 1)]
    assert store.quarantine().count() == 1
    again = backfill_archive_on(store, lines(spark, rows)).collect()
    assert [tuple(r) for r in again] == [(dt.date(2025, 5, 6), 3, 1, 1, 0)]
    assert [(r.product_name, r.status) for r in store.history().collect()] == [("Alpha", A)]
