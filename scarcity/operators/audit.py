"""Checks of the stored history against what was listed, and how long shortages last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import clean_name, remove_ws
from scarcity.operators.cleaning import KEY, clean_values, drop_blank_names, typed_archive_lines
from scarcity.operators.history import resolution_times
from scarcity.operators.snapshots import DATE, stored_dates
from scarcity.session import cut_lineage
from scarcity.sources.listing_html import extract_listing


def page_listings(pages: DataFrame) -> DataFrame:
    """Every row of the pages' listings with cleaned name and status, repeats included."""
    return clean_values(drop_blank_names(extract_listing(pages)))


def _cleaned_once(listed: DataFrame) -> DataFrame:
    """The distinct cleaned names and dates of raw listings. Each spelling is cleaned once, however many rows
    have it; it holds at most one date per day of the calendar."""
    # The spelling is an aggregate, so that no filter on names is moved to the rows before it.
    spellings = listed.groupBy("product_name").agg(F.any_value("product_name").alias("spelling"), F.collect_set(DATE).alias("dates"))
    return (drop_blank_names(spellings, "spelling")
            .select(clean_name("spelling").alias("product_name"), F.explode_outer("dates").alias(DATE)))


def all_listings(history: DataFrame, archive: DataFrame, pages: DataFrame) -> DataFrame:
    """``(product_name, date_scraped)`` of all rows stored, archived or listed on a page; a pair may repeat."""
    return (history.select(*KEY).where("product_name <> ''")
            .union(_cleaned_once(typed_archive_lines(archive)))
            .union(_cleaned_once(extract_listing(pages))))


def listings_as_written(history: DataFrame, archive: DataFrame, pages: DataFrame) -> DataFrame:
    """The same rows with names as they were written: ``product_name, date_scraped, raw``, where ``raw`` names are
    yet to be cleaned. Pages are parsed once, however often the rows are read."""
    return (history.select(*KEY, F.lit(False).alias("raw"))
            .union(typed_archive_lines(archive).select(*KEY, F.lit(True)))
            .union(cut_lineage(extract_listing(pages).select(*KEY)).select(*KEY, F.lit(True))))


def split_product_names(history: DataFrame, archive: DataFrame, pages: DataFrame) -> DataFrame:
    """Names of products that are tracked under several names, which differ only in white space or
    case: ``product_name, group_name, days, first_date, last_date``, where ``group_name`` is the
    least name of the group and ``days`` the distinct dates on which this exact name was listed."""
    names = (all_listings(history, archive, pages).groupBy("product_name")
             .agg(F.countDistinct(DATE).alias("days"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
             .withColumn("folded", F.lower(remove_ws("product_name"))))
    groups = (names.groupBy("folded").agg(F.count("*").alias("names"), F.min("product_name").alias("group_name"))
              .where("names > 1"))
    return names.join(groups, "folded").select("product_name", "group_name", "days", "first_date", "last_date")


def kept_pages_audit(kept_pages: DataFrame, history: DataFrame) -> DataFrame:
    """Products and dates on which the kept pages and the history disagree, over dates that both have:
    ``not_stored``, ``not_listed``, or ``status`` if no status occurs on both sides."""
    listed = page_listings(kept_pages).withColumn("status", F.nullif("status", F.lit("")))
    sides = (listed.select(*KEY, "status", F.lit(True).alias("on_page"))
             .union(history.select(*KEY, "status", F.lit(False))))
    stored = ~F.col("on_page")
    by_status = sides.groupBy(*KEY, "status").agg(F.bool_or("on_page").alias("on_page"), F.bool_or(stored).alias("stored"))
    by_key = by_status.groupBy(*KEY).agg(
        F.bool_or("on_page").alias("on_page"), F.bool_or("stored").alias("stored"),
        F.bool_or(F.col("on_page") & F.col("stored")).alias("agree"),
        F.min(F.when(F.col("on_page"), F.col("status"))).alias("page_status"),
        F.min(F.when(F.col("stored"), F.col("status"))).alias("stored_status"))
    # At most one row per day of the calendar.
    both = by_key.groupBy(DATE).agg(F.bool_or("on_page").alias("p"), F.bool_or("stored").alias("s")).where("p AND s")
    issue = (F.when(~F.col("stored"), "not_stored").when(~F.col("on_page"), "not_listed")
             .when(~F.col("agree"), "status"))
    return (by_key.join(F.broadcast(stored_dates(both)), DATE, "left_semi")
            .select(*KEY, issue.alias("issue"), "page_status", "stored_status").where("issue IS NOT NULL"))


def shortage_survival(history: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of shortages still unresolved after each number of days:
    ``days, at_risk, resolved, survival``. Shortages that ended otherwise, or have not ended, count for as
    long as they were seen."""
    by_days = resolution_times(history).groupBy("days").agg(
        F.count("*").alias("episodes"), F.count_if("resolved").alias("resolved"))
    # One row per number of days, at most as many as the calendar has.
    longer = Window.orderBy(F.desc("days"))
    counted = by_days.withColumn("at_risk", F.sum("episodes").over(longer)).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(Window.orderBy("days"))
    return counted.select("days", "at_risk", "resolved", share.alias("survival"))
