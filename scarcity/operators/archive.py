"""Questions about the CSV archive: deliveries, late files, conflicting lines, overlap
between feeds, and how the archive compares with the stored history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import duckdb_sql as S

from scarcity import labels
from scarcity.functions import file_date_from_name, parse_iso_date
from scarcity.operators.cleaning import (
    ARCHIVE_ORDER,
    KEY,
    clean_valid_lines,
    clean_values,
    distinct_lines,
    drop_blank_names,
    keep_first,
    quarantine_reason,
    typed_archive_lines,
)
from scarcity.operators.snapshots import DATE, stored_dates

_FEED = r"shortages_f(\d+)_"


def with_file_identity(archive: DataFrame) -> DataFrame:
    """Add the feed id and file date written in each line's file name (a `` (1)`` copy
    names the same feed and date)."""
    return archive.withColumns({
        "feed_id": F.regexp_extract("file_name", _FEED, 1),
        "file_date": file_date_from_name("file_name"),
    })


def lines_of_latest_deliveries(archive: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each feed and file date, exact repeats kept, with ``feed_id``
    and ``file_date``.

    A delivery is a distinct ``(file_name, ingested_at)``; per feed and file date the one
    with the greatest ``ingested_at`` wins, ties to the smaller file name. Deliveries are
    one row per file. They are broadcast, so the lines are not shuffled to find their delivery, and
    file names are taken apart once per file."""
    deliveries = with_file_identity(archive.select("file_name", "ingested_at").distinct())
    w = Window.partitionBy("feed_id", "file_date").orderBy(F.desc("ingested_at"), "file_name")
    chosen = (deliveries.withColumn("_rank", F.row_number().over(w))
                        .where(F.col("_rank") == 1).drop("_rank"))
    return (archive.join(F.broadcast(chosen), ["file_name", "ingested_at"])
                   .select(*archive.columns, "feed_id", "file_date"))


def latest_delivery_lines(archive: DataFrame,
                          chosen: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """As :func:`lines_of_latest_deliveries`, exact repeats once. Finding repeats shuffles the lines, so
    a caller that needs only some of them passes a function that chooses them first."""
    return distinct_lines(chosen(lines_of_latest_deliveries(archive)))


def snapshot_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Cleaned snapshot rows from valid archive lines, one per cleaned name and date, the
    first by ``(source, line_no, file_name)`` winning; a missing source sorts after any known one."""
    valid = clean_values(typed_archive_lines(lines))
    return keep_first(valid, KEY, (F.col("source").asc_nulls_last(), F.col("line_no"), F.col("file_name")))


def archive_snapshot_rows(archive: DataFrame) -> DataFrame:
    """The snapshot rows an archive load would insert, before checking the history: valid,
    cleaned lines of the latest deliveries, one per cleaned name and date."""
    lines = latest_delivery_lines(archive)
    return snapshot_rows_from_lines(lines.where(quarantine_reason(lines).isNull()))


def feed_disagreement(archive: DataFrame) -> DataFrame:
    """Products and dates on which feeds list different cleaned statuses.

    Each feed's view of a product on a date is its first valid line for it (by line
    number) in the feed's latest delivery of that date; feeds are told apart by the feed
    id in the file name, so lines without a source still count. One row per product and
    date whose feeds disagree: the number of feeds listing it, of distinct statuses (null
    counts as one), and of feeds listing it ACTIVE and RESOLVED."""
    lines = latest_delivery_lines(archive)
    valid = clean_values(typed_archive_lines(lines.where(quarantine_reason(lines).isNull())))
    per_feed = keep_first(valid, (*KEY, "feed_id"), ("line_no",))
    return (per_feed.groupBy(*KEY)
                    .agg(F.count("*").alias("feeds"),
                         (F.countDistinct("status") + F.max(F.col("status").isNull().cast("int")))
                         .cast("bigint").alias("statuses"),
                         F.count_if(F.col("status") == labels.ACTIVE).alias("active_feeds"),
                         F.count_if(F.col("status") == labels.RESOLVED).alias("resolved_feeds"))
                    .where(F.col("statuses") > 1))


def unloaded_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch rows whose date the history does not hold at all; null dates are dropped.
    The stored dates are at most one row per calendar day, so they are broadcast."""
    return (batch.where(F.col(DATE).isNotNull())
                 .join(F.broadcast(stored_dates(history)), DATE, "left_anti")
                 .select(*batch.columns))


def conflicting_duplicates(archive: DataFrame) -> DataFrame:
    """Cleaned keys listed more than once (exact repeats once), with the number of lines,
    the number of distinct statuses (null counts as one) and the status of the first line
    by ``(ingested_at, file_name, line_no)``."""
    cleaned = clean_values(typed_archive_lines(drop_blank_names(distinct_lines(archive))))
    order = F.struct(*ARCHIVE_ORDER)
    return (cleaned.groupBy(*KEY)
                   .agg(F.count("*").alias("lines"),
                        (F.countDistinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("statuses"),
                        F.min_by("status", order).alias("first_status"))
                   .where(F.col("lines") > 1)
                   .select(*KEY, "lines", F.col("statuses").cast("bigint").alias("statuses"), "first_status"))


def late_arrivals(archive: DataFrame) -> DataFrame:
    """File deliveries that landed more than a day after their file date, by UTC calendar
    date of landing."""
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    deliveries = archive.groupBy("file_name", "ingested_at").agg(F.countDistinct("line_no").alias("lines"))
    return (deliveries.withColumn("file_date", file_date_from_name("file_name"))
                      .withColumn("days_late", F.datediff(landed_day, F.col("file_date")).cast("bigint"))
                      .where(F.col("days_late") > 1)
                      .select("file_name", "ingested_at", "file_date", "days_late", "lines"))


def feed_overlap(archive: DataFrame) -> DataFrame:
    """Cleaned products listed under two or more sources, with the dates they cover."""
    return (clean_valid_lines(archive)
            .groupBy("product_name")
            .agg(F.countDistinct("source").alias("sources"),
                 F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
            .where(F.col("sources") >= 2))


def approx_distinct_products_per_date(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned products per date. HyperLogLog++ keeps a fixed-size
    sketch per date and task, so no product set is ever gathered in one place."""
    return (clean_valid_lines(archive)
            .groupBy(DATE)
            .agg(F.approx_count_distinct("product_name", rsd).cast("double").alias("products")))


def archive_vs_history_diff(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Products added, removed or with a different status set, for dates held by both the
    archive's snapshot rows and the history. Only valid lines of stored dates are shuffled and cleaned. Such
    a line always gives its date a snapshot row, so the common dates are known before that."""
    stored = F.broadcast(stored_dates(history).select(F.col(DATE).alias("stored_on")))

    def comparable(lines: DataFrame) -> DataFrame:
        return (lines.where(quarantine_reason(lines).isNull())
                     .join(stored, parse_iso_date("date_scraped") == F.col("stored_on"), "left_semi"))

    lines = latest_delivery_lines(archive, comparable)
    a = snapshot_rows_from_lines(lines).select(*KEY, F.col("status").alias("archive_status"))
    common = F.broadcast(typed_archive_lines(comparable(lines_of_latest_deliveries(archive))).select(DATE).distinct())
    h = (history.join(common, DATE, "left_semi")
                .groupBy(*KEY)
                .agg(F.min("status").alias("history_status"),
                     F.max("status").alias("_h_max"),
                     F.max(F.col("status").isNull().cast("int")).alias("_h_null"),
                     F.lit(True).alias("_in_h")))
    a = a.withColumn("_in_a", F.lit(True))
    both = a.join(h, list(KEY), "full_outer")
    same_set = (F.when(F.col("archive_status").isNull(),
                       (F.col("_h_null") == 1) & F.col("history_status").isNull())
                 .otherwise((F.col("_h_null") == 0) & (F.col("history_status") == F.col("archive_status"))
                            & (F.col("_h_max") == F.col("archive_status"))))
    change = (F.when(F.col("_in_h").isNull(), F.lit("only_archive"))
               .when(F.col("_in_a").isNull(), F.lit("only_history"))
               .when(~same_set, F.lit("status")))
    return (both.select(*KEY, change.alias("change"), "archive_status", "history_status")
                .where(F.col("change").isNotNull()))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
_VALID_CLEAN_LINES = f"""
SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
       {S.parse_date('date_scraped')} AS date_scraped, source, file_name, line_no, ingested_at
FROM archive_rows
WHERE {S.parse_date('date_scraped')} = {S.file_date('file_name')} AND NOT {S.is_blank('product_name')}"""

UNLOADED_ROWS_SQL = f"""
WITH batch AS (
  SELECT product_name, status, date_scraped, source, file_name, line_no FROM (
    SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
           {S.parse_date('date_scraped')} AS date_scraped, source, file_name, line_no, ingested_at
    FROM archive_rows)
  WHERE product_name <> ''
  QUALIFY row_number() OVER (PARTITION BY product_name, date_scraped
                             ORDER BY ingested_at, file_name, line_no) = 1)
SELECT * FROM batch WHERE date_scraped IS NOT NULL
  AND date_scraped NOT IN (SELECT date_scraped FROM medical_products)"""

CONFLICTING_DUPLICATES_SQL = f"""
WITH lines AS (
  SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
         {S.parse_date('date_scraped')} AS date_scraped, ingested_at, file_name, line_no
  FROM (SELECT DISTINCT ON (file_name, line_no, ingested_at) * FROM archive_rows))
SELECT product_name, date_scraped, count(*) AS lines,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses,
       arg_min_null(status, (ingested_at, file_name, line_no)) AS first_status
FROM lines WHERE product_name <> '' GROUP BY product_name, date_scraped HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""
SELECT file_name, ingested_at, {S.file_date('file_name')} AS file_date,
       CAST(CAST(timezone('UTC', ingested_at) AS DATE) - {S.file_date('file_name')} AS BIGINT) AS days_late,
       count(DISTINCT line_no) AS lines
FROM archive_rows GROUP BY file_name, ingested_at
HAVING CAST(timezone('UTC', ingested_at) AS DATE) - {S.file_date('file_name')} > 1"""

FEED_OVERLAP_SQL = f"""
SELECT product_name, count(DISTINCT source) AS sources, min(date_scraped) AS first_date,
       max(date_scraped) AS last_date
FROM ({_VALID_CLEAN_LINES}) GROUP BY product_name HAVING count(DISTINCT source) >= 2"""

# Exact distinct counts, which the approximate query must stay close to.
EXACT_DISTINCT_PRODUCTS_PER_DATE_SQL = f"""
SELECT date_scraped, CAST(count(DISTINCT product_name) AS DOUBLE) AS products
FROM ({_VALID_CLEAN_LINES}) GROUP BY date_scraped"""

_ARCHIVE_SNAPSHOT = f"""
lines AS (SELECT DISTINCT ON (file_name, line_no, ingested_at) *,
                 regexp_extract(file_name, 'shortages_f(\\d+)_', 1) AS feed_id,
                 {S.file_date('file_name')} AS file_date
          FROM archive_rows),
latest AS (SELECT * FROM lines QUALIFY dense_rank() OVER (PARTITION BY feed_id, file_date
                                                         ORDER BY ingested_at DESC, file_name) = 1),
checked AS (
  SELECT *, CASE WHEN {S.parse_date('date_scraped')} IS NULL THEN 'bad_date'
                 WHEN {S.parse_date('date_scraped')} <> file_date THEN 'date_mismatch'
                 WHEN {S.is_blank('product_name')} THEN 'blank_name' END AS reason
  FROM latest),
snap AS (
  SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
         {S.parse_date('date_scraped')} AS date_scraped, source, line_no, file_name
  FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {S.clean_name('product_name')}, {S.parse_date('date_scraped')}
                             ORDER BY source ASC NULLS LAST, line_no, file_name) = 1)"""

BACKFILL_ARCHIVE_SQL = f"""
WITH {_ARCHIVE_SNAPSHOT},
per_file AS (SELECT file_date AS date_scraped, count(*) AS lines,
                    count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
             FROM checked GROUP BY file_date),
kept AS (SELECT date_scraped, count(*) AS snapshot_rows FROM snap GROUP BY date_scraped)
SELECT p.date_scraped, p.lines, p.quarantined, coalesce(k.snapshot_rows, 0) AS snapshot_rows,
       CASE WHEN p.date_scraped IN (SELECT date_scraped FROM medical_products) THEN 0
            ELSE coalesce(k.snapshot_rows, 0) END AS inserted_rows
FROM per_file p LEFT JOIN kept k USING (date_scraped)"""

ARCHIVE_VS_HISTORY_DIFF_SQL = f"""
WITH {_ARCHIVE_SNAPSHOT},
common AS (SELECT DISTINCT date_scraped FROM snap
           WHERE date_scraped IN (SELECT date_scraped FROM medical_products)),
a AS (SELECT product_name, date_scraped, status FROM snap WHERE date_scraped IN (SELECT date_scraped FROM common)),
h AS (SELECT product_name, date_scraped, min(status) AS history_status, max(status) AS h_max,
             bool_or(status IS NULL) AS h_null
      FROM medical_products WHERE date_scraped IN (SELECT date_scraped FROM common)
      GROUP BY product_name, date_scraped),
j AS (SELECT coalesce(a.product_name, h.product_name) AS product_name,
             coalesce(a.date_scraped, h.date_scraped) AS date_scraped,
             a.product_name IS NOT NULL AS in_a, h.product_name IS NOT NULL AS in_h,
             a.status AS archive_status, h.history_status, h.h_max, h.h_null
      FROM a FULL OUTER JOIN h ON a.product_name = h.product_name AND a.date_scraped = h.date_scraped)
SELECT product_name, date_scraped,
       CASE WHEN NOT in_h THEN 'only_archive' WHEN NOT in_a THEN 'only_history' ELSE 'status' END AS change,
       archive_status, history_status
FROM j
WHERE NOT in_h OR NOT in_a
   OR NOT (CASE WHEN archive_status IS NULL THEN h_null AND history_status IS NULL
                ELSE NOT h_null AND history_status = archive_status AND h_max = archive_status END)"""

FEED_DISAGREEMENT_SQL = f"""
WITH {_ARCHIVE_SNAPSHOT},
per_feed AS (
  SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
         {S.parse_date('date_scraped')} AS date_scraped, feed_id
  FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {S.clean_name('product_name')}, {S.parse_date('date_scraped')}, feed_id
                             ORDER BY line_no) = 1)
SELECT product_name, date_scraped, count(*) AS feeds,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses,
       count(*) FILTER (WHERE status = {S.ACTIVE}) AS active_feeds,
       count(*) FILTER (WHERE status = {S.RESOLVED}) AS resolved_feeds
FROM per_feed GROUP BY product_name, date_scraped
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1"""
