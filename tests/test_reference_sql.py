"""Each query against the same result stated in DuckDB SQL, over the small and odd tables."""

import datetime as dt
import os

import pytest

from scarcity.operators import alerts, archive, cleaning, dashboard, history, snapshots
from scarcity.plans import jobs
from scarcity.plans import queries as q

from tests.conftest import duck_over

# (query, reference SQL, whether the query's row order is part of its result)
CASES = {
    "active_count_latest": (q.active_count_latest, history.ACTIVE_COUNT_LATEST_SQL, False),
    "active_count_on": (q.active_count_on, history.ACTIVE_COUNT_ON_SQL, False),
    "shortage_span": (q.shortage_span, history.SHORTAGE_SPAN_SQL, True),
    "long_running_shortages": (q.long_running_shortages, history.LONG_RUNNING_SHORTAGES_SQL, False),
    "daily_summary": (q.daily_summary, history.DAILY_SUMMARY_SQL, True),
    "active_trend": (q.active_trend, history.ACTIVE_TREND_SQL, True),
    "top_shortage_products": (q.top_shortage_products, history.TOP_SHORTAGE_PRODUCTS_SQL, True),
    "recent_active": (q.recent_active, history.RECENT_ACTIVE_SQL, False),
    "recent_resolved": (q.recent_resolved, history.RECENT_RESOLVED_SQL, False),
    "product_history": (q.product_history, history.PRODUCT_HISTORY_SQL, True),
    "status_change_pairs": (q.status_change_pairs, history.STATUS_CHANGE_PAIRS_SQL, True),
    "adjacent_status_changes": (q.adjacent_status_changes, history.ADJACENT_STATUS_CHANGES_SQL, False),
    "relapse_products": (q.relapse_products, history.RELAPSE_PRODUCTS_SQL, False),
    "shortage_episodes": (q.shortage_episodes, history.SHORTAGE_EPISODES_SQL, False),
    "time_to_resolution": (q.time_to_resolution, history.TIME_TO_RESOLUTION_SQL, False),
    "product_presence_summary": (q.product_presence_summary, history.PRODUCT_PRESENCE_SUMMARY_SQL, False),
    "history_quality_report": (q.history_quality_report, history.HISTORY_QUALITY_REPORT_SQL, False),
    "latest_snapshot": (q.latest_snapshot, snapshots.LATEST_SNAPSHOT_SQL, False),
    "snapshot_on": (q.snapshot_on, snapshots.SNAPSHOT_ON_SQL, False),
    "previous_snapshot_date": (q.previous_snapshot_date, snapshots.PREVIOUS_SNAPSHOT_DATE_SQL, False),
    "missing_snapshot_dates": (q.missing_snapshot_dates, snapshots.MISSING_SNAPSHOT_DATES_SQL, False),
    "detect_alerts_all_dates": (q.detect_alerts_all_dates, alerts.DETECT_ALERTS_ALL_DATES_SQL, False),
    "new_shortage_alerts": (q.new_shortage_alerts, alerts.NEW_SHORTAGE_ALERTS_SQL, False),
    "resolved_shortage_alerts": (q.resolved_shortage_alerts, alerts.RESOLVED_SHORTAGE_ALERTS_SQL, False),
    "detect_alerts": (q.detect_alerts, alerts.DETECT_ALERTS_SQL, False),
    "alert_message": (q.alert_message, alerts.ALERT_MESSAGE_SQL, False),
    "daily_alert_counts": (q.daily_alert_counts, alerts.DAILY_ALERT_COUNTS_SQL, False),
    "alert_log_reconcile": (q.alert_log_reconcile, alerts.ALERT_LOG_RECONCILE_SQL, False),
    "alert_coverage": (q.alert_coverage, alerts.ALERT_COVERAGE_SQL, False),
    "append_alerts": (jobs.append_alerts, alerts.APPEND_ALERTS_SQL, False),
    "daily_alert_run": (jobs.daily_alert_run, alerts.DAILY_ALERT_RUN_SQL, False),
    "kpi_summary": (q.kpi_summary, dashboard.KPI_SUMMARY_SQL, False),
    "distinct_statuses": (q.distinct_statuses, dashboard.DISTINCT_STATUSES_SQL, False),
    "status_class": (q.status_class, dashboard.STATUS_CLASS_SQL, False),
    "filter_status": (q.filter_status, dashboard.FILTER_STATUS_SQL, False),
    "search_products": (q.search_products, dashboard.SEARCH_PRODUCTS_SQL, False),
    "browse_latest": (q.browse_latest, dashboard.BROWSE_LATEST_SQL, False),
    "last_seen_active": (q.last_seen_active, dashboard.LAST_SEEN_ACTIVE_SQL, True),
    "last_seen_resolved": (q.last_seen_resolved, dashboard.LAST_SEEN_RESOLVED_SQL, True),
    "history_feed": (q.history_feed, dashboard.HISTORY_FEED_SQL, True),
    "alerts_feed": (q.alerts_feed, dashboard.ALERTS_FEED_SQL, True),
    "row_count": (q.row_count, dashboard.ROW_COUNT_SQL, False),
    "clean_snapshot": (q.clean_snapshot, cleaning.CLEAN_SNAPSHOT_SQL, False),
    "normalize_names": (q.normalize_names, cleaning.NORMALIZE_NAMES_SQL, False),
    "normalize_status": (q.normalize_status, cleaning.NORMALIZE_STATUS_SQL, False),
    "drop_blank_names": (q.drop_blank_names, cleaning.DROP_BLANK_NAMES_SQL, False),
    "conform_columns": (q.conform_columns, cleaning.CONFORM_COLUMNS_SQL, False),
    "read_snapshot_csv": (jobs.read_snapshot_csv, cleaning.READ_SNAPSHOT_CSV_SQL, False),
    "dedupe_keep_first": (q.dedupe_keep_first, cleaning.DEDUPE_KEEP_FIRST_SQL, False),
    "validate_archive_rows": (jobs.validate_archive_rows, cleaning.VALIDATE_ARCHIVE_ROWS_SQL, False),
    "unloaded_rows": (q.unloaded_rows, archive.UNLOADED_ROWS_SQL, False),
    "conflicting_duplicates": (q.conflicting_duplicates, archive.CONFLICTING_DUPLICATES_SQL, False),
    "late_arrivals": (q.late_arrivals, archive.LATE_ARRIVALS_SQL, False),
    "feed_disagreement": (q.feed_disagreement, archive.FEED_DISAGREEMENT_SQL, False),
    "feed_overlap": (q.feed_overlap, archive.FEED_OVERLAP_SQL, False),
    "backfill_archive": (jobs.backfill_archive, archive.BACKFILL_ARCHIVE_SQL, False),
    "archive_vs_history_diff": (q.archive_vs_history_diff, archive.ARCHIVE_VS_HISTORY_DIFF_SQL, False),
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql, ordered = CASES[name]
    got = _rows(query(spark, folder).collect())
    want = _rows(duck_over(folder).sql(sql).fetchall())
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    if ordered:
        assert got == want
