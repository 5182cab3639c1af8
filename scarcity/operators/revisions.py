"""What the page-fed history said at earlier moments, before late pages corrected it.

A page counts from its ``received_at`` on. Per product and date the first row in page order counts, so a
late page changes what is known only where it comes before the pages received so far, or names a product
that they don't list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity import labels
from scarcity.operators.cleaning import KEY, clean_values, drop_blank_names
from scarcity.operators.feeds import PAGE_ORDER
from scarcity.sources.listing_html import extracted_rows


def history_as_known(pages: DataFrame) -> DataFrame:
    """Every state that the history has had: ``product_name, date_scraped, known_from, known_until,
    status``. The rows with ``known_from <= t`` and ``known_until`` null or after ``t`` are the history as
    it was at ``t``; a change of source or page alone makes no new row."""
    rows = extracted_rows(pages, also=("received_at",)).withColumnRenamed("fetched_on", "date_scraped")
    cleaned = clean_values(drop_blank_names(rows))
    # One row per product, date and moment, however often a page repeats a product.
    first = F.min(F.struct(*PAGE_ORDER, "status")).alias("first")
    moments = Window.partitionBy(*KEY).orderBy("received_at")
    known = (cleaned.groupBy(*KEY, "received_at").agg(first)
             .withColumn("status", F.min("first").over(moments)["status"])
             .withColumn("before", F.lag(F.struct("status")).over(moments))
             .where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))))
    return known.select(*KEY, F.col("received_at").alias("known_from"),
                        F.lead("received_at").over(moments).alias("known_until"), "status")


def _previous_dates(known: DataFrame) -> DataFrame:
    """Which stored date came before each date, and from when until when: ``date_scraped, previous, since,
    till``. Dates are at most one per day of the calendar, so they are worked through on the driver."""
    dates = known.groupBy("date_scraped").agg(F.min("known_from").alias("at")).orderBy("date_scraped").collect()
    found = []
    for i, (day, at) in enumerate(dates):
        till = None
        for earlier in range(i - 1, -1, -1):  # most dates have their predecessor from the start
            previous, known_at = dates[earlier]
            if till is None or known_at < till:
                since = max(at, known_at)
                found.append((day, previous, since, till))
                till = since
                if since == at:
                    break
    schema = "date_scraped date, previous date, since timestamp, till timestamp"
    return known.sparkSession.createDataFrame(found, schema)


def alert_revisions(known: DataFrame) -> DataFrame:
    """From :func:`history_as_known`, every alert and unbroken span of time in which it held:
    ``product_name, alert_type, triggered_at, raised_at, withdrawn_at``. A late page can withdraw an
    alert of its own date and of the next stored date; ``withdrawn_at`` is null for alerts that hold."""
    shifts = F.broadcast(_previous_dates(known))
    today = (known.where(F.col("status").isin(labels.ACTIVE, labels.RESOLVED)).join(shifts, "date_scraped")
             .select("product_name", "date_scraped", "previous", "status", F.greatest("known_from", "since").alias("start"),
                     F.least("known_until", "till").alias("end")))  # the least of a time and null is the time
    before = known.select("product_name", F.col("date_scraped").alias("previous"), F.col("status").alias("status_before"),
                          "known_from", "known_until")
    listed = before.groupBy("product_name", "previous").agg(F.min("known_from").alias("listed_from"))
    new = (today.where(F.col("status") == labels.ACTIVE).join(listed, ["product_name", "previous"], "left")
           .select("product_name", F.lit(labels.NEW_SHORTAGE).alias("alert_type"), "date_scraped", "start",
                   F.least("end", "listed_from").alias("end")))
    resolved = (today.where(F.col("status") == labels.RESOLVED)
                .join(before.where(F.col("status_before") == labels.ACTIVE), ["product_name", "previous"])
                .select("product_name", F.lit(labels.SHORTAGE_RESOLVED).alias("alert_type"), "date_scraped",
                        F.greatest("start", "known_from").alias("start"), F.least("end", "known_until").alias("end")))
    alert = Window.partitionBy("product_name", "alert_type", "date_scraped").orderBy("start")
    spans = (new.union(resolved).where("end IS NULL OR start < end")
             .withColumn("begins", ~F.coalesce(F.lag("end").over(alert) >= F.col("start"), F.lit(False)))
             .withColumn("span", F.count_if("begins").over(alert)))
    return (spans.groupBy("product_name", "alert_type", F.col("date_scraped").alias("triggered_at"), "span")
            .agg(F.min("start").alias("raised_at"), F.when(F.bool_and(F.col("end").isNotNull()), F.max("end")).alias("withdrawn_at"))
            .drop("span"))
