"""Batch jobs that write: the daily run, the archive backfill, alert runs and the CSV
archive. Each works against a ``ShortageStore``; the ``(spark, folder)`` functions at the
end run them over a folder of tables, in a new store under the session's shared folder
layered over that folder's history and alert log, so the given tables are never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scarcity import labels
from scarcity.functions import parse_iso_date
from scarcity.operators.alerts import detect_alerts, detect_alerts_all_dates
from scarcity.operators.archive import lines_of_latest_deliveries, snapshot_rows_from_lines, with_file_identity
from scarcity.operators.cleaning import KEY, LINE_KEY, clean_values, distinct_lines, quarantine_reason, typed_archive_lines
from scarcity.operators.cleaning import validate_archive_rows as _validate
from scarcity.operators.feeds import pages_to_snapshots as _pages_to_snapshots
from scarcity.operators.snapshots import stored_dates
from scarcity.plans.store import ShortageStore, fill_row_defaults as _fill_row_defaults
from scarcity.session import cut_lineage, run_dir
from scarcity.sources import tables
from scarcity.sources.archive_csv import parsed_csv_files

RUN_SUMMARY = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("extracted_rows", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("history_rows", T.LongType()),
    T.StructField("alerts_raised", T.LongType()),
    T.StructField("alerts_stored", T.LongType()),
])


ROWS_PER_MONTH = """
SELECT date_trunc('MONTH', date_scraped) AS month, status, count(*) AS listings
FROM medical_products GROUP BY ALL ORDER BY month, status"""


def run_daily_ingest_on(store: ShortageStore, pages: DataFrame,
                        run_date: dt.date | None = None) -> DataFrame:
    """One daily run over the pages fetched on ``run_date`` (default: the latest fetch
    date): extract and clean; stop if nothing was extracted; write the day's CSV archive
    (replacing it); load the day into the history unless it is already stored; raise the
    day's alerts against the previous stored date and store those not yet logged.
    Returns a one-row summary. A second run with the same inputs loads and stores nothing.
    """
    spark = store.spark
    if run_date is None:
        run_date = pages.agg(F.max("fetched_on")).first()[0]
    snapshot = cut_lineage(_pages_to_snapshots(pages.where(F.col("fetched_on") == F.lit(run_date))))
    extracted = snapshot.count()
    if extracted == 0:
        history_rows = store.history().count()
        return spark.createDataFrame([(run_date, 0, 0, history_rows, 0, 0)], RUN_SUMMARY)
    store.write_archive(snapshot)
    loaded = store.append_snapshots(snapshot).count()
    history = store.history()
    raised = cut_lineage(detect_alerts(history, run_date))
    stored = store.append_alerts(raised).count()
    summary = (run_date, extracted, loaded, history.count(), raised.count(), stored)
    return spark.createDataFrame([summary], RUN_SUMMARY)


def backfill_archive_on(store: ShortageStore, archive: DataFrame,
                        reload: list[dt.date] | None = None) -> DataFrame:
    """Load the CSV archive into the history.

    Per feed and file date only the latest delivery counts (exact repeats once); lines
    with a bad or mismatched date or a blank name are quarantined with their reason; the
    rest are cleaned and de-duplicated, the first by ``(source, line_no)`` winning, and
    inserted for dates the history does not hold. Dates in ``reload`` are replaced whether or not
    the history holds them. Returns per file date the lines, the
    quarantined lines, the snapshot rows and the inserted rows. A rerun inserts nothing."""
    # Exact repeats never change which line is first, so they are only removed where lines are counted or kept.
    lines = lines_of_latest_deliveries(archive)
    lines = lines.withColumn("reason", quarantine_reason(lines))
    store.write_quarantine(distinct_lines(lines.where(F.col("reason").isNotNull()))
                           .select("file_name", "line_no", "ingested_at", "reason", "file_date"))
    valid = lines.where(F.col("reason").isNull())
    day = parse_iso_date("date_scraped")
    again = day.isin(reload or [])
    # Lines of dates that are stored already are left out before their names are cleaned.
    held = F.broadcast(stored_dates(store.history()).select(F.col("date_scraped").alias("stored_on")))
    fresh = valid.where(~again).join(held, day == F.col("stored_on"), "left_anti")
    inserted = store.append_snapshots(snapshot_rows_from_lines(fresh))
    if reload:
        inserted = inserted.unionByName(store.reload_dates(snapshot_rows_from_lines(valid.where(again))))
    per_file = (lines.groupBy(F.col("file_date").alias("date_scraped"), *LINE_KEY)
                .agg(F.max(F.col("reason").isNotNull()).alias("bad"))
                .groupBy("date_scraped").agg(F.count("*").alias("lines"), F.count_if("bad").alias("quarantined")))
    kept = (clean_values(typed_archive_lines(valid)).select(*KEY).distinct()
            .groupBy("date_scraped").agg(F.count("*").alias("snapshot_rows")))
    added = inserted.groupBy("date_scraped").agg(F.count("*").alias("inserted_rows"))
    # All three are one row per date.
    return (per_file.join(kept, "date_scraped", "left").join(added, "date_scraped", "left")
                    .select("date_scraped", "lines", "quarantined",
                            F.coalesce("snapshot_rows", F.lit(0)).alias("snapshot_rows"),
                            F.coalesce("inserted_rows", F.lit(0)).alias("inserted_rows")))


def pages_of_new_dates(store: ShortageStore, pages: DataFrame) -> DataFrame:
    """Pages whose date the history lacks; the others need not be parsed, since a row's date is its
    page's fetch date. Stored dates are at most one per day, so they are broadcast."""
    held = stored_dates(store.history()).withColumnRenamed("date_scraped", "fetched_on")
    return pages.join(F.broadcast(held), "fetched_on", "left_anti")


def daily_alert_run_on(store: ShortageStore, as_of: dt.date | None = None) -> DataFrame:
    """Raise one date's alerts (default: the latest stored date) against the previous
    stored date and append those not yet logged; returns the appended alerts."""
    history = store.history()
    if as_of is None:
        as_of = history.agg(F.max("date_scraped")).first()[0]
    if as_of is None:
        return store.append_alerts(detect_alerts(history, "1970-01-01").limit(0))
    return store.append_alerts(detect_alerts(history, as_of))


def append_alerts_on(store: ShortageStore) -> DataFrame:
    """Recompute alerts for every stored date and append those whose key is not logged."""
    return store.append_alerts(detect_alerts_all_dates(store.history()))


def catch_up_history_on(store: ShortageStore, archive: DataFrame, pages: DataFrame) -> DataFrame:
    """Complete the history: dates it lacks come from the CSV archive, else from fetched pages; then
    every alert that the log lacks is stored. Returns per date where its rows came from, how many
    there are, the products in shortage and resolved, and the alerts stored. A second run adds nothing."""
    held = cut_lineage(stored_dates(store.history()))
    backfill_archive_on(store, archive)
    filled = cut_lineage(stored_dates(store.history()))
    store.append_snapshots(_pages_to_snapshots(pages_of_new_dates(store, pages)))
    alerts = store.append_alerts(detect_alerts_all_dates(store.history()))

    def products(status: str):
        return F.countDistinct(F.when(F.col("status") == status, F.col("product_name")))

    per_date = store.history().groupBy("date_scraped").agg(
        F.count("*").alias("rows"), products(labels.ACTIVE).alias("active_products"),
        products(labels.RESOLVED).alias("resolved_products"))
    origin = (F.when(F.col("was_held"), "history").when(F.col("was_filled"), "archive").otherwise("pages"))
    # Everything joined here has one row per date.
    return (per_date.join(held.withColumn("was_held", F.lit(True)), "date_scraped", "left")
            .join(filled.withColumn("was_filled", F.lit(True)), "date_scraped", "left")
            .join(alerts.groupBy(F.col("triggered_at").alias("date_scraped")).agg(F.count("*").alias("stored")),
                  "date_scraped", "left")
            .select("date_scraped", origin.alias("origin"), "rows", "active_products", "resolved_products",
                    F.coalesce("stored", F.lit(0)).alias("alerts_stored")))


def csv_files_to_archive_on(store: ShortageStore, files: DataFrame) -> DataFrame:
    """Write received CSV files as archive lines, which validation, backfill and the archive stream
    read, and their broken records with a reason beside them. Returns the lines with their file_id."""
    parsed = cut_lineage(parsed_csv_files(files))
    (parsed.where("reason IS NOT NULL").select("file_id", "file_name", "line_no", "reason", "ingested_at")
     .write.mode("append").parquet(f"{store.root}/broken_records"))
    lines = parsed.where("reason IS NULL").drop("reason")
    lines.write.mode("append").parquet(f"{store.root}/archive_lines")
    return lines


# -- runs over a folder of tables ----------------------------------------------------------
def store_over(spark: SparkSession, folder: str, label: str) -> ShortageStore:
    """A new store under the shared folder, layered over the folder's history and alerts."""
    return ShortageStore(spark, run_dir(spark, label),
                         base_history=tables.table_path(folder, labels.HISTORY_TABLE),
                         base_alerts=tables.table_path(folder, labels.ALERT_TABLE))


def run_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for the folder's latest fetch date, into a new store layered over the
    folder's history and alert log; returns the run summary."""
    store = store_over(spark, folder, "daily-ingest")
    return run_daily_ingest_on(store, tables.listing_pages(spark, folder))


def backfill_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's CSV archive into a new store over its history; returns per file
    date the lines, quarantined lines, snapshot rows and inserted rows."""
    store = store_over(spark, folder, "backfill")
    return backfill_archive_on(store, tables.archive_lines(spark, folder))


def daily_alert_run(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the latest stored date's alerts and append those the log lacks; returns them."""
    return daily_alert_run_on(store_over(spark, folder, "alert-run"))


def append_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every date's alerts and append those the log lacks; returns them."""
    return append_alerts_on(store_over(spark, folder, "append-alerts"))


def append_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot rows extracted from the folder's pages into a new store over its
    history, skipping stored dates; returns the inserted rows."""
    store = store_over(spark, folder, "append-snapshots")
    return store.append_snapshots(_pages_to_snapshots(pages_of_new_dates(store, tables.listing_pages(spark, folder))))


def write_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot rows extracted from the folder's pages as a CSV archive, one
    directory per date, and return what reads back."""
    store = ShortageStore(spark, run_dir(spark, "csv-archive"))
    store.write_archive(_pages_to_snapshots(tables.listing_pages(spark, folder)))
    return store.read_archive()


def fill_row_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """History rows (sequential ids, load time) for the snapshot rows of the folder's pages."""
    return _fill_row_defaults(_pages_to_snapshots(tables.listing_pages(spark, folder)))


def validate_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the archive's invalid lines, each with one reason, into a store's
    quarantine table (one folder per file date), and return what was written."""
    store = ShortageStore(spark, run_dir(spark, "quarantine"))
    bad = with_file_identity(_validate(tables.archive_lines(spark, folder)))
    store.write_quarantine(bad.select("file_name", "line_no", "ingested_at", "reason", "file_date"))
    written = store.quarantine()
    if written is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, ingested_at timestamp, reason string")
    return written.select("file_name", "line_no", "ingested_at", "reason")


def read_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines as typed snapshot rows, every line kept: names, statuses and sources
    exactly as read, ``date_scraped`` parsed (null when not an ISO date)."""
    lines = typed_archive_lines(tables.archive_lines(spark, folder))
    return lines.select("file_name", "line_no", "product_name", "status", "date_scraped", "source")


def catch_up_history(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the folder's history from its archive and pages, in a new store layered over it."""
    store = store_over(spark, folder, "catch-up")
    return catch_up_history_on(store, tables.archive_lines(spark, folder), tables.listing_pages(spark, folder))


def csv_files_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines of the folder's received CSV files, written to a new store."""
    return csv_files_to_archive_on(ShortageStore(spark, run_dir(spark, "csv-files")), tables.csv_files(spark, folder))


def sql_query(spark: SparkSession, folder: str, statement: str = ROWS_PER_MONTH) -> DataFrame:
    """A user's own statement over the stored history and alert log."""
    return store_over(spark, folder, "sql").sql(statement)
