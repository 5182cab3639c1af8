"""From fetched listing pages to snapshot rows, and the health of each feed's fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.operators.cleaning import clean_rows
from scarcity.session import cut_lineage
from scarcity.sources.listing_html import extracted_rows, page_stats

PAGE_ORDER = ("fetched_at", "page_id", "row_ord")
SNAPSHOT_COLUMNS = ("product_name", "status", "date_scraped", "source", "page_id", "row_ord")


def page_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Cleaned snapshot rows from pages, one per cleaned name and date, the first in page
    order ``(fetched_at, page_id, row_ord)`` winning; keeps ``fetched_at`` for ordering."""
    rows = extracted_rows(pages).withColumnsRenamed({"fetched_on": "date_scraped", "url": "source"})
    return clean_rows(rows, PAGE_ORDER)


def pages_to_snapshots(pages: DataFrame) -> DataFrame:
    """Snapshot rows ``(product_name, status, date_scraped, source, page_id, row_ord)``."""
    return page_snapshot_rows(pages).select(*SNAPSHOT_COLUMNS)


def snapshot_preview(pages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows, in page order, of the newest extracted date.

    A row's date is its page's fetch date, so the newest extracted date is the newest
    fetch date whenever that day's pages yield any row; only those pages are parsed. If
    they yield none (all failed or in maintenance), every page is parsed once."""
    newest_fetch = pages.where(F.col("html").isNotNull()).agg(F.max("fetched_on")).first()[0]
    rows = cut_lineage(page_snapshot_rows(pages.where(F.col("fetched_on") == F.lit(newest_fetch))))
    if rows.isEmpty():
        rows = cut_lineage(page_snapshot_rows(pages))
        rows = rows.where(F.col("date_scraped") == rows.agg(F.max("date_scraped")).scalar())
    return (rows.orderBy(*PAGE_ORDER).limit(n)
                .select("product_name", "status", "date_scraped"))


def feed_fetch_health(pages: DataFrame) -> DataFrame:
    """Per feed: fetches, failures, pages without a listing table, days fetched more than
    once, pages landing more than 24 hours after the fetch, and extracted data rows.

    Each page is parsed once with its attributes carried alongside, so there is no join;
    the day-level counts are a second aggregation over one row per feed and day."""
    joined = page_stats(pages.select("page_id", "feed_id", "fetched_on", "fetched_at", "received_at",
                                     "http_status", "html", F.col("html").isNull().alias("no_html")))
    failed = F.col("no_html") | (F.col("http_status") != 200)
    no_table = ~F.col("no_html") & ~F.coalesce(F.col("has_table"), F.lit(False))
    late = F.col("received_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    per_day = joined.groupBy("feed_id", "fetched_on").agg(
        F.count("*").alias("pages"), F.count_if(failed).alias("failed"),
        F.count_if(no_table).alias("no_table"), F.count_if(late).alias("late"),
        F.coalesce(F.sum("rows_extracted"), F.lit(0)).alias("rows_extracted"))
    return per_day.groupBy("feed_id").agg(
        F.sum("pages").alias("pages"), F.sum("failed").alias("failed"),
        F.sum("no_table").alias("no_table"), F.count_if(F.col("pages") > 1).alias("repeat_days"),
        F.sum("late").alias("late"), F.sum("rows_extracted").cast("bigint").alias("rows_extracted"))
