"""Questions about the stored history: counts, spans, trends, changes and episodes.

Status comparisons are exact unless a function says it strips the status, as the listing
view does. Every per-product computation first aggregates to one row per product and day,
so a product repeated many times within a day never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity import labels
from scarcity.functions import duckdb_sql as S
from scarcity.functions import strip_ws
from scarcity.operators.alerts import daily_flags
from scarcity.operators.snapshots import DATE, as_of_date, date_calendar, latest_date

def _active():
    return F.col("status") == labels.ACTIVE


def _resolved():
    return F.col("status") == labels.RESOLVED


def active_count_latest(history: DataFrame) -> DataFrame:
    """ACTIVE rows on the latest stored date, with that date; no row when there are none."""
    return (history.where((F.col(DATE) == latest_date(history)) & _active())
                   .groupBy(F.col(DATE).alias("fecha"))
                   .agg(F.count("*").alias("total_escasez_activa"))
                   .select("total_escasez_activa", "fecha"))


def active_count_on(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """ACTIVE rows on one date; always one row, 0 when the date is not stored."""
    day = as_of_date(history, as_of)
    return (history.where((F.col(DATE) == day) & _active())
                   .agg(F.count("*").alias("total_escasez")))


def shortage_span(history: DataFrame) -> DataFrame:
    """Per product, first and last ACTIVE date and the days between, longest first. One
    observation gives 0; gaps and resolved periods in between are included."""
    return (history.where(_active())
                   .groupBy("product_name")
                   .agg(F.min(DATE).alias("primer_registro"), F.max(DATE).alias("ultimo_registro"))
                   .withColumn("dias_en_escasez",
                               F.datediff("ultimo_registro", "primer_registro").cast("bigint"))
                   .orderBy(F.desc("dias_en_escasez"), "product_name"))


def long_running_shortages(history: DataFrame, as_of: dt.date | str | None = None,
                           min_days: int = 7) -> DataFrame:
    """Products first ACTIVE at least ``min_days`` before ``as_of`` (exactly 7 included),
    whether or not they are still ACTIVE."""
    day = as_of_date(history, as_of)
    return (history.where(_active())
                   .groupBy("product_name")
                   .agg(F.min(DATE).alias("primer_registro"))
                   .where(F.col("primer_registro") <= F.date_sub(day, min_days)))


def daily_summary(history: DataFrame) -> DataFrame:
    """Per date: all rows, ACTIVE rows and RESOLVED rows, newest first."""
    return (history.groupBy(F.col(DATE).alias("fecha"))
                   .agg(F.count("*").alias("total_registros"),
                        F.count_if(_active()).alias("en_escasez"),
                        F.count_if(_resolved()).alias("resueltos"))
                   .orderBy(F.desc("fecha")))


def active_trend(history: DataFrame) -> DataFrame:
    """ACTIVE rows (stripped status) per date, oldest first; dates with none are absent."""
    return (history.where(strip_ws("status") == labels.ACTIVE)
                   .groupBy(DATE).agg(F.count("*").alias("total_en_escasez"))
                   .orderBy(DATE))


def top_shortage_products(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most ACTIVE rows; ties by name."""
    return (history.where(_active())
                   .groupBy("product_name").agg(F.count("*").alias("veces_en_escasez"))
                   .orderBy(F.desc("veces_en_escasez"), "product_name")
                   .limit(k))


def recent_active(history: DataFrame, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Every ACTIVE row dated on or after ``as_of - days``, newest first."""
    day = as_of_date(history, as_of)
    return (history.where(_active() & (F.col(DATE) >= F.date_sub(day, days)))
                   .select("product_name", "status", F.col(DATE).alias("fecha_deteccion"))
                   .orderBy(F.desc("fecha_deteccion"), "product_name"))


def recent_resolved(history: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Every RESOLVED row (not the older label) dated on or after ``as_of - days``."""
    day = as_of_date(history, as_of)
    return (history.where(_resolved() & (F.col(DATE) >= F.date_sub(day, days)))
                   .select("product_name", F.col(DATE).alias("fecha_resolucion"))
                   .orderBy(F.desc("fecha_resolucion"), "product_name"))


def most_listed_product(history: DataFrame):
    """The product with the most rows, ties to the smallest name, as a scalar subquery."""
    return (history.groupBy("product_name").agg(F.count("*").alias("n"))
                   .orderBy(F.desc("n"), "product_name").limit(1)
                   .select("product_name").scalar())


def product_history(history: DataFrame, name: str | None = None) -> DataFrame:
    """One product's rows, oldest first (default: the most listed product)."""
    target = F.lit(name) if name is not None else most_listed_product(history)
    return (history.where(F.col("product_name") == target)
                   .orderBy(DATE, "id")
                   .select("product_name", "status", DATE))


def status_change_pairs(history: DataFrame) -> DataFrame:
    """Every pair of a product's rows where an earlier date had a different status from a
    later one; null statuses never pair, and repeated rows multiply.

    The output is pairwise by definition: m days of one status and n of another give
    m x n rows. Only its last step makes pairs: until then a product and date carries the earlier
    dates of each other status as a list, at most one date per day of the calendar, so what is
    shuffled and sorted is a small part of the output. Each list is then written out in place,
    in order. Repeated rows are counted, and their copies made last."""
    obs = (history.where(F.col("status").isNotNull())
                  .groupBy("product_name", DATE, "status").agg(F.count("*").alias("n")))
    before = (obs.groupBy("product_name", F.col("status").alias("estado_anterior"), F.col("n").alias("n_before"))
                 .agg(F.collect_list(DATE).alias("dates")))
    changed = (obs.join(before, "product_name").where(F.col("status") != F.col("estado_anterior"))
                  .withColumn("dates", F.filter("dates", lambda day: day < F.col(DATE))).where(F.size("dates") > 0))
    lists = changed.select("product_name", F.col(DATE).alias("fecha_actual"), F.struct(
        "dates", "estado_anterior", F.col("status").alias("estado_actual"), (F.col("n") * F.col("n_before")).alias("copies")).alias("list"))
    ordered = (lists.groupBy("product_name", "fecha_actual").agg(F.collect_list("list").alias("lists"))
                    .orderBy(F.desc("fecha_actual"), "product_name"))
    pairs = F.flatten(F.transform("lists", lambda each: F.transform(each["dates"], lambda day: F.struct(
        day.alias("fecha_anterior"), each["estado_anterior"].alias("estado_anterior"),
        each["estado_actual"].alias("estado_actual"), each["copies"].alias("copies")))))
    expanded = ordered.select("product_name", "fecha_actual", F.inline(F.sort_array(pairs)))
    copies = F.when(F.col("copies") > 1, F.sequence(F.lit(1), F.col("copies"))).otherwise(F.array(F.lit(1)))
    return (expanded.withColumn("_copy", F.explode(copies))
                    .select("product_name", "estado_anterior", "estado_actual", "fecha_anterior", "fecha_actual"))


def daily_status(history: DataFrame) -> DataFrame:
    """One status per product and date: the least non-null status, null if all are null."""
    return history.groupBy("product_name", DATE).agg(F.min("status").alias("status"))


def adjacent_status_changes(history: DataFrame) -> DataFrame:
    """Status changes between each product's successive observed dates; null differs from
    any value and null to null is no change."""
    w = Window.partitionBy("product_name").orderBy(DATE)
    days = (daily_status(history)
            .withColumn("fecha_anterior", F.lag(DATE).over(w))
            .withColumn("estado_anterior", F.lag("status").over(w)))
    return (days.where(F.col("fecha_anterior").isNotNull()
                       & ~F.col("estado_anterior").eqNullSafe(F.col("status")))
                .select("product_name", "fecha_anterior", "estado_anterior",
                        F.col(DATE).alias("fecha_actual"), F.col("status").alias("estado_actual")))


def relapse_products(history: DataFrame) -> DataFrame:
    """Products that went from RESOLVED (or the older label) back to ACTIVE between
    successive observed dates, with the number of relapses and the latest one's date."""
    w = Window.partitionBy("product_name").orderBy(DATE)
    days = daily_status(history).withColumn("before", F.lag("status").over(w))
    relapse = F.col("before").isin(labels.RESOLVED, labels.OLD_RESOLVED) & (F.col("status") == labels.ACTIVE)
    return (days.where(relapse)
                .groupBy("product_name")
                .agg(F.count("*").alias("relapses"), F.max(DATE).alias("last_relapse")))


def _episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive stored dates on which a product is ACTIVE, with how each
    ended on the next stored date: ``resolved``, ``absent``, ``other``, or ``open`` when
    the run reaches the last stored date.

    Gaps and islands over the stored-date index: per product, a run starts wherever the
    previous observation was not ACTIVE on the immediately preceding stored date. The next
    observation (``lead``) tells how the run ended, so no join back to the history is
    needed."""
    cal = F.broadcast(date_calendar(history).select(DATE, "date_index", "next_date"))
    w = Window.partitionBy("product_name").orderBy(DATE)
    days = daily_flags(history).join(cal, DATE)
    days = (days.withColumn("prev_index", F.lag("date_index").over(w))
                .withColumn("prev_active", F.lag("active").over(w))
                .withColumn("next_seen", F.lead(DATE).over(w))
                .withColumn("next_resolved", F.lead("resolved").over(w)))
    starts = F.col("active") & ~(F.coalesce(F.col("prev_active"), F.lit(False))
                                 & (F.col("prev_index") == F.col("date_index") - 1))
    days = days.withColumn("episode", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ended_by = (F.when(F.col("next_date").isNull(), F.lit("open"))
                 .when(~F.coalesce(F.col("next_seen") == F.col("next_date"), F.lit(False)), F.lit("absent"))
                 .when(F.col("next_resolved"), F.lit("resolved"))
                 .otherwise(F.lit("other")))
    last = F.struct(F.col(DATE), ended_by.alias("ended_by"), F.col("next_date"))
    return (days.where(F.col("active"))
                .groupBy("product_name", "episode")
                .agg(F.min(DATE).alias("episode_start"), F.count("*").alias("snapshots"),
                     F.max(last).alias("_last"))
                .select("product_name", "episode_start",
                        F.col("_last")[DATE].alias("episode_end"), "snapshots",
                        F.col("_last")["ended_by"].alias("ended_by"),
                        F.col("_last")["next_date"].alias("next_date")))


def shortage_episodes(history: DataFrame) -> DataFrame:
    """Shortage episodes ``(product_name, episode_start, episode_end, snapshots, ended_by)``:
    maximal runs of consecutive stored dates on which a product is ACTIVE, ended by
    ``resolved``, ``absent``, ``other`` or still ``open``."""
    return _episodes(history).drop("next_date")


def time_to_resolution(history: DataFrame) -> DataFrame:
    """Episodes that ended resolved: days from the episode start to the resolving date."""
    ep = _episodes(history).where(F.col("ended_by") == "resolved")
    return ep.select("product_name", "episode_start", F.col("next_date").alias("resolved_on"),
                     F.datediff("next_date", "episode_start").cast("bigint").alias("days_to_resolve"))


def resolution_times(history: DataFrame) -> DataFrame:
    """Every shortage episode's ``days`` to its resolution, or as far as it was seen if it is not
    known to be ``resolved``."""
    resolved = F.col("ended_by") == "resolved"
    end = F.when(resolved, F.col("next_date")).otherwise(F.col("episode_end"))
    return _episodes(history).select(F.datediff(end, "episode_start").cast("bigint").alias("days"),
                                     resolved.alias("resolved"))


def product_presence_summary(history: DataFrame) -> DataFrame:
    """Per product: first and last listed date, listed, ACTIVE and RESOLVED day counts, and
    the least non-null status on the last listed date."""
    per_day = history.groupBy("product_name", DATE).agg(
        F.min("status").alias("day_status"),
        F.max(_active().cast("int")).alias("a"),
        F.max(_resolved().cast("int")).alias("r"))
    return per_day.groupBy("product_name").agg(
        F.min(DATE).alias("first_seen"), F.max(DATE).alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.count_if(F.col("a") == 1).alias("active_snapshots"),
        F.count_if(F.col("r") == 1).alias("resolved_snapshots"),
        F.max_by("day_status", DATE).alias("last_status"))


def history_quality_report(history: DataFrame) -> DataFrame:
    """Per stored date: rows, distinct products, null and unknown statuses, products with
    repeated rows, and null sources."""
    known = F.col("status").isin(labels.ACTIVE, labels.RESOLVED, labels.OLD_RESOLVED)
    per_key = history.groupBy(DATE, "product_name").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("status").isNotNull() & ~known).alias("unknown_status"),
        F.count_if(F.col("source").isNull()).alias("null_source"))
    return per_key.groupBy(DATE).agg(
        F.sum("n").alias("rows"), F.count("*").alias("products"),
        F.sum("null_status").alias("null_status"), F.sum("unknown_status").alias("unknown_status"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"), F.sum("null_source").alias("null_source"))


def approx_span_quantiles(history: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the per-product shortage spans, one row per quantile.
    ``percentile_approx`` keeps a bounded sketch per task, so its cost does not grow with
    the number of products; rank error is about 1/accuracy of the product count."""
    spans = (history.where(_active()).groupBy("product_name")
                    .agg(F.datediff(F.max(DATE), F.min(DATE)).alias("days")))
    qs = list(quantiles)
    values = spans.agg(F.percentile_approx("days", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "days")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("days").cast("double").alias("days"))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
ACTIVE_COUNT_LATEST_SQL = f"""
SELECT count(*) AS total_escasez_activa, date_scraped AS fecha FROM medical_products
WHERE status = {S.ACTIVE} AND date_scraped = {S.LATEST} GROUP BY date_scraped"""

ACTIVE_COUNT_ON_SQL = f"""
SELECT count(*) AS total_escasez FROM medical_products
WHERE status = {S.ACTIVE} AND date_scraped = {S.LATEST}"""

SHORTAGE_SPAN_SQL = f"""
SELECT product_name, min(date_scraped) AS primer_registro, max(date_scraped) AS ultimo_registro,
       CAST(max(date_scraped) - min(date_scraped) AS BIGINT) AS dias_en_escasez
FROM medical_products WHERE status = {S.ACTIVE} GROUP BY product_name
ORDER BY dias_en_escasez DESC, product_name"""

LONG_RUNNING_SHORTAGES_SQL = f"""
SELECT product_name, min(date_scraped) AS primer_registro FROM medical_products
WHERE status = {S.ACTIVE} GROUP BY product_name
HAVING min(date_scraped) <= {S.LATEST} - 7"""

DAILY_SUMMARY_SQL = f"""
SELECT date_scraped AS fecha, count(*) AS total_registros,
       count(*) FILTER (WHERE status = {S.ACTIVE}) AS en_escasez,
       count(*) FILTER (WHERE status = {S.RESOLVED}) AS resueltos
FROM medical_products GROUP BY date_scraped ORDER BY fecha DESC"""

ACTIVE_TREND_SQL = f"""
SELECT date_scraped, count(*) AS total_en_escasez FROM medical_products
WHERE {S.strip('status')} = {S.ACTIVE} GROUP BY date_scraped ORDER BY date_scraped"""

TOP_SHORTAGE_PRODUCTS_SQL = f"""
SELECT product_name, count(*) AS veces_en_escasez FROM medical_products
WHERE status = {S.ACTIVE} GROUP BY product_name
ORDER BY veces_en_escasez DESC, product_name LIMIT 10"""

RECENT_ACTIVE_SQL = f"""
SELECT product_name, status, date_scraped AS fecha_deteccion FROM medical_products
WHERE status = {S.ACTIVE} AND date_scraped >= {S.LATEST} - 7
ORDER BY fecha_deteccion DESC, product_name"""

RECENT_RESOLVED_SQL = f"""
SELECT product_name, date_scraped AS fecha_resolucion FROM medical_products
WHERE status = {S.RESOLVED} AND date_scraped >= {S.LATEST} - 30
ORDER BY fecha_resolucion DESC, product_name"""

PRODUCT_HISTORY_SQL = """
WITH target AS (SELECT product_name FROM medical_products GROUP BY product_name
                ORDER BY count(*) DESC, product_name LIMIT 1)
SELECT m.product_name, m.status, m.date_scraped FROM medical_products m JOIN target USING (product_name)
ORDER BY m.date_scraped, m.id"""

STATUS_CHANGE_PAIRS_SQL = """
SELECT a.product_name, a.status AS estado_anterior, b.status AS estado_actual,
       a.date_scraped AS fecha_anterior, b.date_scraped AS fecha_actual
FROM medical_products a JOIN medical_products b
  ON a.product_name = b.product_name AND a.date_scraped < b.date_scraped AND a.status <> b.status
ORDER BY fecha_actual DESC, a.product_name, fecha_anterior, estado_anterior, estado_actual"""

_DAY_STATUS = """
day_status AS (SELECT product_name, date_scraped, min(status) AS status
               FROM medical_products GROUP BY product_name, date_scraped),
steps AS (SELECT product_name, date_scraped, status,
                 lag(date_scraped) OVER (PARTITION BY product_name ORDER BY date_scraped) AS prev_date,
                 lag(status) OVER (PARTITION BY product_name ORDER BY date_scraped) AS prev_status
          FROM day_status)"""

ADJACENT_STATUS_CHANGES_SQL = f"""
WITH {_DAY_STATUS}
SELECT product_name, prev_date AS fecha_anterior, prev_status AS estado_anterior,
       date_scraped AS fecha_actual, status AS estado_actual
FROM steps WHERE prev_date IS NOT NULL AND prev_status IS DISTINCT FROM status"""

RELAPSE_PRODUCTS_SQL = f"""
WITH {_DAY_STATUS}
SELECT product_name, count(*) AS relapses, max(date_scraped) AS last_relapse FROM steps
WHERE prev_status IN ({S.RESOLVED}, {S.OLD_RESOLVED}) AND status = {S.ACTIVE}
GROUP BY product_name"""

_EPISODES = f"""
dates AS (SELECT date_scraped, row_number() OVER (ORDER BY date_scraped) AS idx,
                 lead(date_scraped) OVER (ORDER BY date_scraped) AS next_date
          FROM (SELECT DISTINCT date_scraped FROM medical_products)),
flags AS (SELECT product_name, date_scraped,
                 bool_or(status = {S.ACTIVE}) IS TRUE AS active,
                 bool_or(status = {S.RESOLVED}) IS TRUE AS resolved
          FROM medical_products GROUP BY product_name, date_scraped),
act AS (SELECT f.product_name, f.date_scraped, d.idx, d.next_date,
               d.idx - row_number() OVER (PARTITION BY f.product_name ORDER BY f.date_scraped) AS grp
        FROM flags f JOIN dates d USING (date_scraped) WHERE f.active),
runs AS (SELECT product_name, min(date_scraped) AS episode_start, max(date_scraped) AS episode_end,
                count(*) AS snapshots, arg_max_null(next_date, date_scraped) AS next_date
         FROM act GROUP BY product_name, grp),
episodes AS (
  SELECT r.product_name, r.episode_start, r.episode_end, r.snapshots, r.next_date,
         CASE WHEN r.next_date IS NULL THEN 'open'
              WHEN f.product_name IS NULL THEN 'absent'
              WHEN f.resolved THEN 'resolved' ELSE 'other' END AS ended_by
  FROM runs r LEFT JOIN flags f ON f.product_name = r.product_name AND f.date_scraped = r.next_date)"""

SHORTAGE_EPISODES_SQL = f"""
WITH {_EPISODES}
SELECT product_name, episode_start, episode_end, snapshots, ended_by FROM episodes"""

TIME_TO_RESOLUTION_SQL = f"""
WITH {_EPISODES}
SELECT product_name, episode_start, next_date AS resolved_on,
       CAST(next_date - episode_start AS BIGINT) AS days_to_resolve
FROM episodes WHERE ended_by = 'resolved'"""

PRODUCT_PRESENCE_SUMMARY_SQL = f"""
WITH days AS (SELECT product_name, date_scraped, min(status) AS day_status,
                     bool_or(status = {S.ACTIVE}) IS TRUE AS a, bool_or(status = {S.RESOLVED}) IS TRUE AS r
              FROM medical_products GROUP BY product_name, date_scraped)
SELECT product_name, min(date_scraped) AS first_seen, max(date_scraped) AS last_seen,
       count(*) AS snapshots, count(*) FILTER (WHERE a) AS active_snapshots,
       count(*) FILTER (WHERE r) AS resolved_snapshots, arg_max_null(day_status, date_scraped) AS last_status
FROM days GROUP BY product_name"""

HISTORY_QUALITY_REPORT_SQL = f"""
WITH k AS (SELECT date_scraped, product_name, count(*) AS n,
                  count(*) FILTER (WHERE status IS NULL) AS null_status,
                  count(*) FILTER (WHERE status IS NOT NULL
                                   AND status NOT IN ({S.ACTIVE}, {S.RESOLVED}, {S.OLD_RESOLVED})) AS unknown_status,
                  count(*) FILTER (WHERE source IS NULL) AS null_source
           FROM medical_products GROUP BY date_scraped, product_name)
SELECT date_scraped, CAST(sum(n) AS BIGINT) AS rows, count(*) AS products,
       CAST(sum(null_status) AS BIGINT) AS null_status, CAST(sum(unknown_status) AS BIGINT) AS unknown_status,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(sum(null_source) AS BIGINT) AS null_source
FROM k GROUP BY date_scraped"""
