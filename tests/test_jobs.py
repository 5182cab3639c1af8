"""Writing jobs over the small tables: reruns change nothing, empty runs write nothing."""

import datetime as dt

from pyspark.sql import functions as F

from scarcity.plans import jobs
from scarcity.sources import tables


def test_daily_run_twice(spark, small):
    store = jobs.store_over(spark, small, "test-daily-twice")
    pages = tables.listing_pages(spark, small)
    first = jobs.run_daily_ingest_on(store, pages).first()
    assert first.extracted_rows > 0 and first.loaded_rows == first.extracted_rows
    assert first.alerts_stored == first.alerts_raised
    history_before, alerts_before = store.history().count(), store.alerts().count()
    second = jobs.run_daily_ingest_on(store, pages).first()
    assert (second.loaded_rows, second.alerts_stored) == (0, 0)
    assert second.extracted_rows == first.extracted_rows and second.alerts_raised == first.alerts_raised
    assert (store.history().count(), store.alerts().count()) == (history_before, alerts_before)
    archived = store.read_archive().where(F.col("date_scraped") == first.run_date).count()
    assert archived == first.extracted_rows


def test_daily_run_without_pages_writes_nothing(spark, small):
    store = jobs.store_over(spark, small, "test-daily-empty")
    summary = jobs.run_daily_ingest_on(store, tables.listing_pages(spark, small), dt.date(2020, 1, 1)).first()
    assert (summary.extracted_rows, summary.loaded_rows, summary.alerts_raised, summary.alerts_stored) == (0, 0, 0, 0)
    assert summary.history_rows == tables.history(spark, small).count()
    assert store.quarantine() is None
    assert store._read(store.history_path, store.history().schema) is None


def test_backfill_twice(spark, small):
    store = jobs.store_over(spark, small, "test-backfill")
    archive = tables.archive_lines(spark, small)
    first = jobs.backfill_archive_on(store, archive).collect()
    assert sum(r.inserted_rows for r in first) > 0
    assert all(r.inserted_rows in (0, r.snapshot_rows) for r in first)
    second = jobs.backfill_archive_on(store, archive).collect()
    assert sum(r.inserted_rows for r in second) == 0
    assert sorted((r.date_scraped, r.snapshot_rows) for r in first) == sorted((r.date_scraped, r.snapshot_rows) for r in second)
    quarantined = store.quarantine()
    assert quarantined.count() == sum(r.quarantined for r in first)


def test_alert_runs_twice(spark, small):
    store = jobs.store_over(spark, small, "test-alert-runs")
    appended = jobs.append_alerts_on(store).count()
    assert jobs.append_alerts_on(store).count() == 0
    assert store.alerts().count() == tables.alert_log(spark, small).count() + appended
    assert jobs.daily_alert_run_on(store).count() == 0


def test_validate_writes_quarantine(spark, small):
    out = jobs.validate_archive_rows(spark, small)
    assert set(r.reason for r in out.collect()) <= {"bad_date", "date_mismatch", "blank_name"}
    assert out.count() > 0


def test_backfill_reloads_named_dates(spark, small):
    store = jobs.store_over(spark, small, "test-backfill-reload")
    archive = tables.archive_lines(spark, small)
    first = {r.date_scraped: r for r in jobs.backfill_archive_on(store, archive).collect()}
    day = next(d for d, r in sorted(first.items()) if r.inserted_rows > 0)
    again = {r.date_scraped: r for r in jobs.backfill_archive_on(store, archive, reload=[day]).collect()}
    assert again[day].inserted_rows == first[day].snapshot_rows
    assert sum(r.inserted_rows for d, r in again.items() if d != day) == 0
    assert store.history().where(F.col("date_scraped") == day).count() == first[day].snapshot_rows
