"""Snapshot dates: the latest and previous stored dates, one day's snapshot, and gaps.

"Previous" is always the greatest *stored* date before a day, for the whole table, not the
calendar day before and not a product's own previous row. Reference dates that default to
the latest stored date are scalar subqueries, so the plan stays lazy and a date-partitioned
history prunes to the partitions it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import duckdb_sql as S

DATE = "date_scraped"


def latest_date(history: DataFrame) -> Column:
    """The greatest stored snapshot date, as a scalar subquery (null when empty)."""
    return history.agg(F.max(DATE)).scalar()


def as_of_date(history: DataFrame, as_of: dt.date | str | None = None) -> Column:
    """A reference date: the given one, or by default the latest stored date."""
    if as_of is None:
        return latest_date(history)
    return F.lit(as_of).cast("date")


def previous_date(history: DataFrame, day: Column) -> Column:
    """The greatest stored date strictly before ``day``, or null."""
    return history.where(F.col(DATE) < day).agg(F.max(DATE)).scalar()


def stored_dates(history: DataFrame) -> DataFrame:
    """Distinct stored dates. At most one row per calendar day, so it is small enough to
    broadcast whatever the size of the history."""
    return history.select(DATE).where(F.col(DATE).isNotNull()).distinct()


def date_list(df: DataFrame, column: str = DATE) -> list[dt.date]:
    """The distinct non-null dates of a column, on the driver. Bounded by the calendar (one
    value per day), so it is safe to collect; used to prune date partitions with ``isin``,
    which a semi-join against an unfiltered date set would not do."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def previous_snapshot_date(history: DataFrame) -> DataFrame:
    """``(date_scraped, previous_date)`` for every stored date; null for the first.

    The window has no partition key, which is fine here: it runs over the distinct dates
    only, one row per calendar day."""
    w = Window.orderBy(DATE)
    return stored_dates(history).withColumn("previous_date", F.lag(DATE).over(w))


def date_calendar(history: DataFrame) -> DataFrame:
    """Stored dates with their position, previous and next stored date:
    ``(date_scraped, date_index, previous_date, next_date)``."""
    w = Window.orderBy(DATE)
    return (stored_dates(history)
            .withColumn("date_index", F.row_number().over(w))
            .withColumn("previous_date", F.lag(DATE).over(w))
            .withColumn("next_date", F.lead(DATE).over(w)))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Every row of the greatest stored date, repeated keys included."""
    return history.where(F.col(DATE) == latest_date(history))


def snapshot_on(history: DataFrame, day: dt.date | str | None = None,
                status: str | None = None) -> DataFrame:
    """Distinct products listed on ``day`` (default: latest), optionally with exactly
    ``status``."""
    cond = F.col(DATE) == as_of_date(history, day)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return history.where(cond).select("product_name").distinct()


def missing_snapshot_dates(history: DataFrame) -> DataFrame:
    """Calendar dates strictly between the first and last stored date with no snapshot."""
    bounds = history.agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
    days = bounds.select(F.explode(
        F.when(F.datediff("hi", "lo") >= 2,
               F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))).alias(DATE))
    missing = days.join(F.broadcast(stored_dates(history)), DATE, "left_anti")
    return missing.select(F.col(DATE).alias("missing_date"))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
LATEST_SNAPSHOT_SQL = f"""
SELECT id, product_name, status, date_scraped, source, created_at FROM medical_products
WHERE date_scraped = {S.LATEST}"""

SNAPSHOT_ON_SQL = f"""
SELECT DISTINCT product_name FROM medical_products WHERE date_scraped = {S.LATEST}"""

PREVIOUS_SNAPSHOT_DATE_SQL = """
SELECT date_scraped, lag(date_scraped) OVER (ORDER BY date_scraped) AS previous_date
FROM (SELECT DISTINCT date_scraped FROM medical_products)"""

MISSING_SNAPSHOT_DATES_SQL = """
WITH b AS (SELECT min(date_scraped) AS lo, max(date_scraped) AS hi FROM medical_products),
days AS (SELECT CAST(unnest(generate_series(CAST(lo + 1 AS TIMESTAMP), CAST(hi - 1 AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS d
         FROM b WHERE hi - lo >= 2)
SELECT d AS missing_date FROM days WHERE d NOT IN (SELECT date_scraped FROM medical_products)"""
