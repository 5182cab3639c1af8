"""Physical plans: where the shuffles, joins, pushed filters and Python stages are."""

import datetime as dt
import os
import re

from scarcity.operators import alerts as al
from scarcity.operators import archive as ar
from scarcity.operators import cleaning as cl
from scarcity.operators import history as hi
from scarcity.operators import snapshots as sn
from scarcity.operators.feeds import pages_to_snapshots
from scarcity.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_limits_before_the_shuffle(spark, small):
    text = plan(cl.clean_snapshot(tables.archive_lines(spark, small)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_names_are_stripped_once(spark, small):
    text = plan(cl.clean_values(tables.archive_lines(spark, small)))
    # Once for the name and once for the status.
    assert text.count(r"(?<=[!-~])") == 2


def test_archive_lines_find_their_delivery_without_a_shuffle(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many files
    try:
        text = plan(ar.lines_of_latest_deliveries(tables.archive_lines(spark, small)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_comparison_shuffles_only_lines_it_compares(spark, small):
    text = plan(ar.archive_vs_history_diff(tables.archive_lines(spark, small), tables.history(spark, small)))
    by_line = [m.start() for m in re.finditer(r"Exchange hashpartitioning\(file_name#\d+, line_no#", text)]
    assert len(by_line) == 1
    # Lines are checked, and those of dates that are not stored dropped, below the shuffle that finds repeats.
    assert "bad_date" in text[by_line[0]:] and "bad_date" not in text[:by_line[0]]


def test_status_pairs_is_an_equi_join_on_the_name(spark, small):
    text = plan(hi.status_change_pairs(tables.history(spark, small)))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_date_filter_reaches_the_scan(spark, small):
    df = sn.snapshot_on(tables.history(spark, small), dt.date(2025, 3, 1))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(date_scraped), EqualTo(date_scraped,2025-03-01)]" in text


def test_only_needed_columns_are_read(spark, small):
    text = plan(hi.shortage_span(tables.history(spark, small)))
    assert "ReadSchema: struct<product_name:string,status:string,date_scraped:date>" in text


def test_partitioned_history_prunes_dates(spark, small, tmp_path):
    path = os.path.join(str(tmp_path), "history")
    tables.history(spark, small).write.partitionBy("date_scraped").parquet(path)
    history = spark.read.parquet(path)
    df = al.detect_alerts(history, dt.date(2025, 3, 1))
    df.collect()
    text = plan(df)
    assert "PartitionFilters" in text


def test_no_python_outside_page_parsing(spark, small):
    history = tables.history(spark, small)
    for df in (al.detect_alerts_all_dates(history), hi.shortage_episodes(history),
               cl.clean_snapshot(tables.archive_lines(spark, small))):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text
    assert "FlatMapGroupsInArrow" in plan(pages_to_snapshots(tables.listing_pages(spark, small)))


def test_alert_calendar_is_broadcast(spark, small):
    text = plan(al.detect_alerts_all_dates(tables.history(spark, small)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_selected_dates_prune_partitions(spark, small, tmp_path):
    path = os.path.join(str(tmp_path), "history_by_date")
    tables.history(spark, small).write.partitionBy("date_scraped").parquet(path)
    history = spark.read.parquet(path)
    dates = spark.createDataFrame([(dt.date(2025, 3, 1),)], "date_scraped date")
    text = plan(al.detect_alerts_on_dates(history, dates))
    # The target date and its previous stored date, and nothing else, are read.
    assert re.search(r"PartitionFilters: \[date_scraped#\d+ IN \(2025-02-28,2025-03-01\)", text)


def test_latest_date_filter_prunes_partitions(spark, small, tmp_path):
    path = os.path.join(str(tmp_path), "history_latest")
    tables.history(spark, small).write.partitionBy("date_scraped").parquet(path)
    df = sn.latest_snapshot(spark.read.parquet(path))
    df.collect()
    text = plan(df)
    # The latest date is a scalar subquery applied as a partition filter at run time, and
    # finding it reads partition values only.
    assert re.search(r"PartitionFilters: \[isnotnull\(date_scraped#\d+\), \(date_scraped#\d+ = Subquery", text)
    assert "ReadSchema: struct<>" in text
