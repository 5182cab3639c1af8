"""Named queries over a folder holding the four tables, each a function of
``(spark, folder)`` returning a lazy DataFrame with default parameters.

Operators take DataFrames; these functions only read the tables and call them, so the same
operators run unchanged over a history loaded any other way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarcity import schemas
from scarcity.functions import clean_name
from scarcity.operators import alerts as al
from scarcity.operators import archive as ar
from scarcity.operators import audit as au
from scarcity.operators import cleaning as cl
from scarcity.operators import dashboard as db
from scarcity.operators import feeds as fd
from scarcity.operators import history as hi
from scarcity.operators import misspellings as ms
from scarcity.operators import revisions as rv
from scarcity.operators import risk as ri
from scarcity.operators import snapshots as sn
from scarcity.session import cut_lineage
from scarcity.sources import tables
from scarcity.sources.listing_html import extract_listing as _extract_listing


def _h(spark: SparkSession, folder: str) -> DataFrame:
    return tables.history(spark, folder)


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.alert_log(spark, folder)


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return tables.archive_lines(spark, folder)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listing_pages(spark, folder)


# -- history ------------------------------------------------------------------------------
def active_count_latest(spark, folder):
    return hi.active_count_latest(_h(spark, folder))


def active_count_on(spark, folder):
    return hi.active_count_on(_h(spark, folder))


def shortage_span(spark, folder):
    return hi.shortage_span(_h(spark, folder))


def long_running_shortages(spark, folder):
    return hi.long_running_shortages(_h(spark, folder))


def daily_summary(spark, folder):
    return hi.daily_summary(_h(spark, folder))


def active_trend(spark, folder):
    return hi.active_trend(_h(spark, folder))


def top_shortage_products(spark, folder):
    return hi.top_shortage_products(_h(spark, folder))


def recent_active(spark, folder):
    return hi.recent_active(_h(spark, folder))


def recent_resolved(spark, folder):
    return hi.recent_resolved(_h(spark, folder))


def product_history(spark, folder):
    return hi.product_history(_h(spark, folder))


def status_change_pairs(spark, folder):
    return hi.status_change_pairs(_h(spark, folder))


def adjacent_status_changes(spark, folder):
    return hi.adjacent_status_changes(_h(spark, folder))


def relapse_products(spark, folder):
    return hi.relapse_products(_h(spark, folder))


def shortage_episodes(spark, folder):
    return hi.shortage_episodes(_h(spark, folder))


def time_to_resolution(spark, folder):
    return hi.time_to_resolution(_h(spark, folder))


def product_presence_summary(spark, folder):
    return hi.product_presence_summary(_h(spark, folder))


def history_quality_report(spark, folder):
    return hi.history_quality_report(_h(spark, folder))


def approx_span_quantiles(spark, folder):
    return hi.approx_span_quantiles(_h(spark, folder))


def dedupe_keep_first(spark, folder):
    return cl.dedupe_keep_first(_h(spark, folder))


# -- snapshots ----------------------------------------------------------------------------
def latest_snapshot(spark, folder):
    return sn.latest_snapshot(_h(spark, folder))


def snapshot_on(spark, folder):
    return sn.snapshot_on(_h(spark, folder))


def previous_snapshot_date(spark, folder):
    return sn.previous_snapshot_date(_h(spark, folder))


def missing_snapshot_dates(spark, folder):
    return sn.missing_snapshot_dates(_h(spark, folder))


# -- alerts -------------------------------------------------------------------------------
def new_shortage_alerts(spark, folder):
    return al.new_shortage_alerts(_h(spark, folder))


def resolved_shortage_alerts(spark, folder):
    return al.resolved_shortage_alerts(_h(spark, folder))


def detect_alerts(spark, folder):
    return al.detect_alerts(_h(spark, folder))


def detect_alerts_all_dates(spark, folder):
    return al.detect_alerts_all_dates(_h(spark, folder))


def alert_message(spark, folder):
    return al.alert_message_check(_alerts(spark, folder))


def daily_alert_counts(spark, folder):
    return al.daily_alert_counts(_alerts(spark, folder))


def alert_log_reconcile(spark, folder):
    return al.alert_log_reconcile(_h(spark, folder), _alerts(spark, folder))


def alert_coverage(spark, folder):
    return al.alert_coverage(_h(spark, folder), _alerts(spark, folder))


# -- dashboard ----------------------------------------------------------------------------
def kpi_summary(spark, folder):
    return db.kpi_summary(_h(spark, folder), _alerts(spark, folder))


def distinct_statuses(spark, folder):
    return db.distinct_statuses(_h(spark, folder))


def status_class(spark, folder):
    return db.status_class(_h(spark, folder))


def filter_status(spark, folder):
    return db.filter_status(_h(spark, folder))


def search_products(spark, folder):
    return db.search_products(_h(spark, folder))


def browse_latest(spark, folder):
    return db.browse_latest(_h(spark, folder))


def last_seen_active(spark, folder):
    return db.last_seen_active(_h(spark, folder))


def last_seen_resolved(spark, folder):
    return db.last_seen_resolved(_h(spark, folder))


def history_feed(spark, folder):
    return db.history_feed(_h(spark, folder))


def alerts_feed(spark, folder):
    """The alert panel; a missing alert table gives an empty feed, other errors raise."""
    try:
        alerts = _alerts(spark, folder)
        alerts.schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        alerts = spark.createDataFrame([], schemas.ALERTS)
    return db.alerts_feed(alerts)


def row_count(spark, folder):
    return db.row_count(_h(spark, folder), _alerts(spark, folder))


# -- archive ------------------------------------------------------------------------------
def clean_snapshot(spark, folder):
    return cl.clean_snapshot(_archive(spark, folder))


def normalize_names(spark, folder):
    return cl.normalize_names(_archive(spark, folder))


def normalize_status(spark, folder):
    return cl.normalize_status(_archive(spark, folder))


def drop_blank_names(spark, folder):
    return cl.drop_blank_names(_archive(spark, folder))


def conform_columns(spark, folder):
    return cl.conform_columns(_archive(spark, folder))


def unloaded_rows(spark, folder):
    # The date belongs to a row's key, so lines of stored dates can go before any cleaning.
    history, lines = _h(spark, folder), cl.typed_archive_lines(_archive(spark, folder))
    return cl.clean_typed_lines(ar.unloaded_rows(lines, history))


def conflicting_duplicates(spark, folder):
    return ar.conflicting_duplicates(_archive(spark, folder))


def feed_disagreement(spark, folder):
    return ar.feed_disagreement(_archive(spark, folder))


def late_arrivals(spark, folder):
    return ar.late_arrivals(_archive(spark, folder))


def feed_overlap(spark, folder):
    return ar.feed_overlap(_archive(spark, folder))


def approx_distinct_products_per_date(spark, folder):
    return ar.approx_distinct_products_per_date(_archive(spark, folder))


def archive_vs_history_diff(spark, folder):
    return ar.archive_vs_history_diff(_archive(spark, folder), _h(spark, folder))


# -- pages --------------------------------------------------------------------------------
def extract_listing(spark, folder):
    return _extract_listing(_pages(spark, folder))


def pages_to_snapshots(spark, folder):
    return fd.pages_to_snapshots(_pages(spark, folder))


def snapshot_preview(spark, folder):
    return fd.snapshot_preview(_pages(spark, folder))


def feed_fetch_health(spark, folder):
    return fd.feed_fetch_health(_pages(spark, folder))


def split_product_names(spark, folder):
    return au.split_product_names(_h(spark, folder), _archive(spark, folder), _pages(spark, folder))


def kept_pages_audit(spark, folder):
    return au.kept_pages_audit(tables.kept_pages(spark, folder), _h(spark, folder))


def shortage_survival(spark, folder):
    return au.shortage_survival(_h(spark, folder))


def history_as_known(spark, folder):
    return rv.history_as_known(_pages(spark, folder))


def alert_revisions(spark, folder):
    return rv.alert_revisions(cut_lineage(history_as_known(spark, folder)))


def misspelled_products(spark, folder):
    listed = au.listings_as_written(_h(spark, folder), _archive(spark, folder), _pages(spark, folder))
    return ms.misspelled_products(listed, name=F.when(F.col("raw"), clean_name("product_name")).otherwise(F.col("product_name")))


def shortage_risk(spark, folder):
    return ri.shortage_risk(_h(spark, folder))
