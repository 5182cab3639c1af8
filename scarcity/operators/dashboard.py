"""The monitoring view's panels: headline figures, the status filter and search, the latest
listing, recent movements and the alert feed.

The view compares statuses after stripping white space; the listing search is a regular
expression matched without regard to case.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.functions import duckdb_sql as S

from scarcity import labels, schemas
from scarcity.functions import status_class as status_class_of
from scarcity.functions import strip_ws
from scarcity.operators.snapshots import DATE, latest_snapshot

def _stripped():
    return strip_ws("status")


def kpi_summary(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: ACTIVE and RESOLVED rows on the latest date (stripped status), all history
    rows, all stored alerts."""
    return latest_snapshot(history).agg(
        F.count_if(_stripped() == labels.ACTIVE).alias("active_latest"),
        F.count_if(_stripped() == labels.RESOLVED).alias("resolved_latest"),
    ).withColumns({"history_rows": history.agg(F.count("*")).scalar(),
                   "alert_rows": alerts.agg(F.count("*")).scalar()})


def distinct_statuses(history: DataFrame) -> DataFrame:
    """Distinct stripped statuses offered by the status filter; case kept, null included."""
    return history.select(_stripped().alias("status")).distinct()


def status_class(history: DataFrame) -> DataFrame:
    """Each distinct stripped status with its display class."""
    return distinct_statuses(history).withColumn("status_class", status_class_of("status"))


def filter_status(history: DataFrame, status: str = labels.ACTIVE) -> DataFrame:
    """Rows whose stripped status equals ``status``; ``Todos`` keeps every row."""
    rows = history.select("id", "product_name", _stripped().alias("status"), DATE)
    if status == labels.ALL_STATUSES:
        return rows
    return rows.where(F.col("status") == status)


def search_pattern(pattern: str, literal: bool = False) -> str:
    """A Java regular expression for the search box: case folded with Unicode rules, and
    the text quoted when ``literal`` is set."""
    body = re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", pattern) if literal else pattern
    return "(?iu)" + body


def search_products(history: DataFrame, pattern: str = "sodium inj", literal: bool = False) -> DataFrame:
    """Rows whose name matches ``pattern`` anywhere, ignoring case. An empty pattern keeps
    every row, a null name never matches, and an invalid pattern is an error."""
    rows = history.select("id", "product_name", "status", DATE)
    if pattern == "":
        return rows
    return rows.where(F.col("product_name").rlike(search_pattern(pattern, literal)))


def browse_latest(history: DataFrame, status: str = labels.ALL_STATUSES, pattern: str = "",
                  literal: bool = False) -> DataFrame:
    """The latest snapshot narrowed by a status choice and a name search, each row with the
    display class of its stripped status."""
    rows = latest_snapshot(history).select("id", "product_name", _stripped().alias("status"), DATE)
    if status != labels.ALL_STATUSES:
        rows = rows.where(F.col("status") == status)
    if pattern != "":
        rows = rows.where(F.col("product_name").rlike(search_pattern(pattern, literal)))
    return rows.withColumn("status_class", status_class_of("status"))


def _last_seen(history: DataFrame, status: str, k: int) -> DataFrame:
    return (history.where(_stripped() == status)
                   .groupBy("product_name").agg(F.max(DATE).alias(DATE))
                   .orderBy(F.desc(DATE), "product_name")
                   .limit(k))


def last_seen_active(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products whose latest ACTIVE row is most recent, with that date."""
    return _last_seen(history, labels.ACTIVE, k)


def last_seen_resolved(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products whose latest RESOLVED row is most recent, with that date."""
    return _last_seen(history, labels.RESOLVED, k)


def history_feed(history: DataFrame) -> DataFrame:
    """The whole history, newest date first, then by name and id."""
    return history.select(*schemas.HISTORY.fieldNames()).orderBy(F.desc(DATE), "product_name", "id")


def alerts_feed(alerts: DataFrame) -> DataFrame:
    """The stored alerts, newest first, then by name, type and id."""
    return (alerts.select(*schemas.ALERTS.fieldNames())
                  .orderBy(F.desc("triggered_at"), "product_name", "alert_type", "id"))


def row_count(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows in the history and in the alert log."""
    return (history.agg(F.count("*").alias("rows")).select(F.lit(labels.HISTORY_TABLE).alias("table_name"), "rows")
            .unionByName(alerts.agg(F.count("*").alias("rows"))
                               .select(F.lit(labels.ALERT_TABLE).alias("table_name"), "rows")))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
_STRIPPED = S.strip("status")

KPI_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE date_scraped = {S.LATEST} AND {_STRIPPED} = {S.ACTIVE}) AS active_latest,
       count(*) FILTER (WHERE date_scraped = {S.LATEST} AND {_STRIPPED} = {S.RESOLVED}) AS resolved_latest,
       count(*) AS history_rows, (SELECT count(*) FROM alert_log) AS alert_rows
FROM medical_products"""

DISTINCT_STATUSES_SQL = f"SELECT DISTINCT {_STRIPPED} AS status FROM medical_products"

STATUS_CLASS_SQL = f"""
SELECT status, CASE WHEN status = {S.ACTIVE} THEN 'active' WHEN status = {S.RESOLVED} THEN 'resolved'
                    ELSE 'other' END AS status_class
FROM ({DISTINCT_STATUSES_SQL})"""

FILTER_STATUS_SQL = f"""
SELECT id, product_name, {_STRIPPED} AS status, date_scraped FROM medical_products
WHERE {_STRIPPED} = {S.ACTIVE}"""

SEARCH_PRODUCTS_SQL = """
SELECT id, product_name, status, date_scraped FROM medical_products
WHERE regexp_matches(product_name, '(?i)sodium inj')"""

BROWSE_LATEST_SQL = f"""
SELECT id, product_name, {_STRIPPED} AS status, date_scraped,
       CASE WHEN {_STRIPPED} = {S.ACTIVE} THEN 'active' WHEN {_STRIPPED} = {S.RESOLVED} THEN 'resolved'
            ELSE 'other' END AS status_class
FROM medical_products WHERE date_scraped = {S.LATEST}"""

LAST_SEEN_ACTIVE_SQL = f"""
SELECT product_name, max(date_scraped) AS date_scraped FROM medical_products WHERE {_STRIPPED} = {S.ACTIVE}
GROUP BY product_name ORDER BY date_scraped DESC, product_name LIMIT 10"""

LAST_SEEN_RESOLVED_SQL = f"""
SELECT product_name, max(date_scraped) AS date_scraped FROM medical_products WHERE {_STRIPPED} = {S.RESOLVED}
GROUP BY product_name ORDER BY date_scraped DESC, product_name LIMIT 10"""

HISTORY_FEED_SQL = """
SELECT id, product_name, status, date_scraped, source, created_at FROM medical_products
ORDER BY date_scraped DESC, product_name, id"""

ALERTS_FEED_SQL = """
SELECT id, product_name, alert_type, message, triggered_at FROM alert_log
ORDER BY triggered_at DESC, product_name, alert_type, id"""

ROW_COUNT_SQL = """
SELECT 'medical_products' AS table_name, count(*) AS rows FROM medical_products
UNION ALL SELECT 'alert_log', count(*) FROM alert_log"""
