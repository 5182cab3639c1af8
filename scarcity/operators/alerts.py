"""Alert rules: a new shortage and a resolved shortage, for one date or all dates at once.

Truth table against the previous stored date p of a date d:

    product on p     | ACTIVE on d | RESOLVED on d
    absent           | new         | -
    ACTIVE           | -           | resolved
    anything else    | -           | -

So a relapse, a disappearance and a resolution after an absence raise nothing, and the
first stored date raises nothing at all. Names match exactly, case included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import duckdb_sql as S

from scarcity import labels
from scarcity.functions import alert_message
from scarcity.operators.snapshots import DATE, as_of_date, date_calendar, date_list, previous_date

ALERT_KEY = ("product_name", "alert_type", "triggered_at")
ALERT_COLUMNS = ("product_name", "alert_type", "message", "triggered_at")


def daily_flags(history: DataFrame) -> DataFrame:
    """One row per product and stored date: whether any row then is ACTIVE or RESOLVED.
    Partial aggregation collapses repeated keys before the shuffle."""
    return history.groupBy("product_name", DATE).agg(
        F.max((F.col("status") == labels.ACTIVE).cast("int")).alias("_active"),
        F.max((F.col("status") == labels.RESOLVED).cast("int")).alias("_resolved"),
    ).select("product_name", DATE,
             F.coalesce(F.col("_active") == 1, F.lit(False)).alias("active"),
             F.coalesce(F.col("_resolved") == 1, F.lit(False)).alias("resolved"))


def _alert_rows(df: DataFrame, type_col) -> DataFrame:
    return df.select(
        "product_name",
        type_col.alias("alert_type"),
        alert_message(type_col, F.col("product_name"), F.col("triggered_at")).alias("message"),
        "triggered_at")


def detect_alerts_all_dates(history: DataFrame) -> DataFrame:
    """Alerts for every stored date in one pass, without a loop over days.

    Per product, the previous observed date and its ACTIVE flag come from ``lag`` over the
    product's own dates (after aggregation, at most one row per product and day, so a hot
    product cannot skew the window). Each date's previous *stored* date comes from a
    broadcast calendar of the distinct dates. A product is new when it is ACTIVE and was
    not observed on the previous stored date; resolved when it is RESOLVED and its previous
    observation is the previous stored date, ACTIVE."""
    w = Window.partitionBy("product_name").orderBy(DATE)
    flags = (daily_flags(history)
             .withColumn("seen_before", F.lag(DATE).over(w))
             .withColumn("active_before", F.lag("active").over(w)))
    cal = F.broadcast(date_calendar(history).select(DATE, "previous_date"))
    joined = flags.join(cal, DATE).where(F.col("previous_date").isNotNull())
    on_previous = F.coalesce(F.col("seen_before") == F.col("previous_date"), F.lit(False))
    is_new = F.col("active") & ~on_previous
    is_resolved = F.col("resolved") & on_previous & F.coalesce(F.col("active_before"), F.lit(False))
    typed = joined.select(
        "product_name", F.col(DATE).alias("triggered_at"),
        F.explode(F.array_compact(F.array(
            F.when(is_new, F.lit(labels.NEW_SHORTAGE)),
            F.when(is_resolved, F.lit(labels.SHORTAGE_RESOLVED))))).alias("alert_type"))
    return _alert_rows(typed, F.col("alert_type"))


def detect_alerts_on_dates(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Alerts for the given stored dates only (a ``date_scraped`` column), reading just those
    dates and their previous stored dates.

    Previous dates come from the calendar of the whole history (partition values only);
    the history is then cut to the target and previous dates, which prunes a
    date-partitioned history to those partitions, before the one-pass detection. Its
    ``lag`` finds a product's previous observation inside the cut exactly when that lies
    on the previous stored date. The date lists hold at most one value per day."""
    targets = date_list(dates)
    if not targets:
        return detect_alerts_all_dates(history.limit(0))
    cal = date_calendar(history).where(F.col(DATE).isin(targets)).select(DATE, "previous_date")
    pairs = cal.collect()
    needed = sorted({d for row in pairs for d in row if d is not None})
    alerting = [row[DATE] for row in pairs if row["previous_date"] is not None]
    cut = history.where(F.col(DATE).isin(needed))
    return detect_alerts_all_dates(cut).where(F.col("triggered_at").isin(alerting))


def alert_changes(history: DataFrame, log: DataFrame, days: list[dt.date]) -> DataFrame:
    """What has to happen to the log's rows of ``days`` so that they are the alerts that ``history``
    supports, each once: the columns of the log and ``change``.

    ``kept`` rows are right. ``corrected`` ones get the message they should have. ``removed`` ones are
    repeats, of which the least id stays, or have no ground in the history. ``added`` alerts are new and
    have no id yet."""
    dates = history.sparkSession.createDataFrame([(d,) for d in days], f"{DATE} date")
    expected = detect_alerts_on_dates(history, dates).withColumnRenamed("message", "right_message")
    repeats = F.row_number().over(Window.partitionBy(*ALERT_KEY).orderBy("id"))
    change = (F.when(F.col("id").isNull(), "added")
              .when((F.col("repeat") > 1) | F.col("right_message").isNull(), "removed")
              .when(~F.col("message").eqNullSafe(F.col("right_message")), "corrected").otherwise("kept"))
    return (log.withColumn("repeat", repeats).join(expected, list(ALERT_KEY), "full_outer").withColumn("change", change)
            .select("id", "product_name", "alert_type",
                    F.when(F.col("change") == "removed", F.col("message")).otherwise(F.col("right_message")).alias("message"),
                    "triggered_at", "change"))


def _day_products(history: DataFrame, day, status: str | None = None) -> DataFrame:
    cond = F.col(DATE) == day
    if status is not None:
        cond = cond & (F.col("status") == status)
    return history.where(cond).select("product_name").distinct()


def new_shortage_alerts(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Products ACTIVE on ``as_of`` that were not listed at all on the previous stored date.
    Reads two dates only; empty when there is no previous stored date."""
    day = as_of_date(history, as_of)
    prev = previous_date(history, day)
    today = _day_products(history, day, labels.ACTIVE).where(prev.isNotNull())
    new = today.join(_day_products(history, prev), "product_name", "left_anti")
    return _alert_rows(new.withColumn("triggered_at", day), F.lit(labels.NEW_SHORTAGE))


def resolved_shortage_alerts(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Products RESOLVED on ``as_of`` that were ACTIVE on the previous stored date."""
    day = as_of_date(history, as_of)
    prev = previous_date(history, day)
    today = _day_products(history, day, labels.RESOLVED)
    resolved = today.join(_day_products(history, prev, labels.ACTIVE), "product_name", "left_semi")
    return _alert_rows(resolved.withColumn("triggered_at", day), F.lit(labels.SHORTAGE_RESOLVED))


def detect_alerts(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """All alerts of one date: new and resolved together, nothing removed."""
    return new_shortage_alerts(history, as_of).unionByName(resolved_shortage_alerts(history, as_of))


def alert_message_check(alerts: DataFrame) -> DataFrame:
    """Every stored alert with the message its type, name and date should carry, and
    whether the stored message equals it."""
    expected = alert_message("alert_type", "product_name", "triggered_at")
    return alerts.select(
        "id", expected.alias("expected_message"),
        F.coalesce(F.col("message") == expected, F.lit(False)).alias("matches"))


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Stored alerts and distinct products per date and alert type."""
    return alerts.groupBy("triggered_at", "alert_type").agg(
        F.count("*").alias("alerts"), F.countDistinct("product_name").alias("products"))


def alert_log_reconcile(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Differences between the stored log and alerts recomputed from the history:
    ``missing`` (expected, never stored), ``repeated`` (expected, stored more than once)
    and ``unexpected`` (stored, not expected)."""
    expected = detect_alerts_all_dates(history).select(*ALERT_KEY).withColumn("expected", F.lit(True))
    stored = alerts.groupBy(*ALERT_KEY).agg(F.count("*").alias("stored_count"))
    both = expected.join(stored, list(ALERT_KEY), "full_outer")
    count = F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint")
    issue = (F.when(F.col("expected").isNull(), F.lit("unexpected"))
              .when(count == 0, F.lit("missing"))
              .when(count > 1, F.lit("repeated")))
    return (both.select(*ALERT_KEY, issue.alias("issue"), count.alias("stored_count"))
                .where(F.col("issue").isNotNull()))


def alert_coverage(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per date, how completely the log holds the alerts recomputed from the history:
    expected alerts, expected alerts stored at least once, stored more than once, and
    stored alerts that were not expected. A day lost in a crash shows as expected alerts
    with none stored; a rerun shows as repeated ones."""
    expected = detect_alerts_all_dates(history).select(*ALERT_KEY).withColumn("expected", F.lit(True))
    stored = alerts.groupBy(*ALERT_KEY).agg(F.count("*").alias("n"))
    both = expected.join(stored, list(ALERT_KEY), "full_outer")
    is_expected = F.coalesce(F.col("expected"), F.lit(False))
    return both.groupBy("triggered_at").agg(
        F.count_if(is_expected).alias("expected"),
        F.count_if(is_expected & F.col("n").isNotNull()).alias("stored"),
        F.count_if(is_expected & (F.col("n") > 1)).alias("repeated"),
        F.count_if(~is_expected).alias("unexpected"))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
_CALENDAR = """cal AS (SELECT d, lag(d) OVER (ORDER BY d) AS p
                FROM (SELECT DISTINCT date_scraped AS d FROM medical_products))"""

DETECT_ALERTS_ALL_DATES_SQL = f"""
WITH {_CALENDAR}
SELECT DISTINCT m.product_name, {S.NEW} AS alert_type, {S.message(S.NEW, 'm.product_name', 'cal.d')} AS message,
       cal.d AS triggered_at
FROM medical_products m JOIN cal ON m.date_scraped = cal.d
WHERE cal.p IS NOT NULL AND m.status = {S.ACTIVE}
  AND NOT EXISTS (SELECT 1 FROM medical_products x WHERE x.product_name = m.product_name AND x.date_scraped = cal.p)
UNION ALL
SELECT DISTINCT m.product_name, {S.SOLVED}, {S.message(S.SOLVED, 'm.product_name', 'cal.d')}, cal.d
FROM medical_products m JOIN cal ON m.date_scraped = cal.d
WHERE cal.p IS NOT NULL AND m.status = {S.RESOLVED}
  AND EXISTS (SELECT 1 FROM medical_products x WHERE x.product_name = m.product_name
              AND x.date_scraped = cal.p AND x.status = {S.ACTIVE})"""

_ON_LATEST = f"""WITH {_CALENDAR}, latest AS (SELECT d, p FROM cal WHERE d = {S.LATEST})"""

NEW_SHORTAGE_ALERTS_SQL = f"""
{_ON_LATEST}
SELECT DISTINCT m.product_name, {S.NEW} AS alert_type,
       {S.message(S.NEW, 'm.product_name', 'latest.d')} AS message, latest.d AS triggered_at
FROM medical_products m JOIN latest ON m.date_scraped = latest.d
WHERE latest.p IS NOT NULL AND m.status = {S.ACTIVE}
  AND NOT EXISTS (SELECT 1 FROM medical_products x WHERE x.product_name = m.product_name AND x.date_scraped = latest.p)"""

RESOLVED_SHORTAGE_ALERTS_SQL = f"""
{_ON_LATEST}
SELECT DISTINCT m.product_name, {S.SOLVED} AS alert_type,
       {S.message(S.SOLVED, 'm.product_name', 'latest.d')} AS message, latest.d AS triggered_at
FROM medical_products m JOIN latest ON m.date_scraped = latest.d
WHERE m.status = {S.RESOLVED}
  AND EXISTS (SELECT 1 FROM medical_products x WHERE x.product_name = m.product_name
              AND x.date_scraped = latest.p AND x.status = {S.ACTIVE})"""

DETECT_ALERTS_SQL = f"""
SELECT * FROM ({NEW_SHORTAGE_ALERTS_SQL}) UNION ALL SELECT * FROM ({RESOLVED_SHORTAGE_ALERTS_SQL})"""

ALERT_MESSAGE_SQL = f"""
SELECT id, {S.message('alert_type', 'product_name', 'triggered_at')} AS expected_message,
       coalesce(message = {S.message('alert_type', 'product_name', 'triggered_at')}, false) AS matches
FROM alert_log"""

DAILY_ALERT_COUNTS_SQL = """
SELECT triggered_at, alert_type, count(*) AS alerts, count(DISTINCT product_name) AS products
FROM alert_log GROUP BY triggered_at, alert_type"""

ALERT_LOG_RECONCILE_SQL = f"""
WITH expected AS (SELECT product_name, alert_type, triggered_at FROM ({DETECT_ALERTS_ALL_DATES_SQL})),
stored AS (SELECT product_name, alert_type, triggered_at, count(*) AS n FROM alert_log
           GROUP BY product_name, alert_type, triggered_at),
both_sides AS (
  SELECT coalesce(e.product_name, s.product_name) AS product_name,
         coalesce(e.alert_type, s.alert_type) AS alert_type,
         coalesce(e.triggered_at, s.triggered_at) AS triggered_at,
         e.product_name IS NOT NULL AS expected, coalesce(s.n, 0) AS stored_count
  FROM expected e FULL OUTER JOIN stored s
    ON e.product_name = s.product_name AND e.alert_type = s.alert_type AND e.triggered_at = s.triggered_at)
SELECT product_name, alert_type, triggered_at,
       CASE WHEN NOT expected THEN 'unexpected' WHEN stored_count = 0 THEN 'missing' ELSE 'repeated' END AS issue,
       stored_count
FROM both_sides WHERE NOT expected OR stored_count <> 1"""

# Alerts recomputed for every date whose key the log does not hold yet.
APPEND_ALERTS_SQL = f"""
SELECT a.* FROM ({DETECT_ALERTS_ALL_DATES_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM alert_log l WHERE l.product_name = a.product_name
                  AND l.alert_type = a.alert_type AND l.triggered_at = a.triggered_at)"""

# The latest date's alerts whose key the log does not hold yet.
DAILY_ALERT_RUN_SQL = f"""
SELECT a.* FROM ({DETECT_ALERTS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM alert_log l WHERE l.product_name = a.product_name
                  AND l.alert_type = a.alert_type AND l.triggered_at = a.triggered_at)"""

ALERT_COVERAGE_SQL = f"""
WITH expected AS (SELECT product_name, alert_type, triggered_at FROM ({DETECT_ALERTS_ALL_DATES_SQL})),
stored AS (SELECT product_name, alert_type, triggered_at, count(*) AS n FROM alert_log
           GROUP BY product_name, alert_type, triggered_at),
j AS (SELECT coalesce(e.triggered_at, s.triggered_at) AS triggered_at, e.product_name IS NOT NULL AS expected, s.n
      FROM expected e FULL OUTER JOIN stored s
        ON e.product_name = s.product_name AND e.alert_type = s.alert_type AND e.triggered_at = s.triggered_at)
SELECT triggered_at, count(*) FILTER (WHERE expected) AS expected,
       count(*) FILTER (WHERE expected AND n IS NOT NULL) AS stored,
       count(*) FILTER (WHERE expected AND n > 1) AS repeated,
       count(*) FILTER (WHERE NOT expected) AS unexpected
FROM j GROUP BY triggered_at"""
