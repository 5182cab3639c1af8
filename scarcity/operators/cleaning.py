"""Cleaning, validation and de-duplication of raw listing rows and archive lines.

Cleaning runs in this order: strip and title-case the name, strip and relabel the status,
drop blank names, then keep the first row per cleaned name and date. De-duplication ranks
rows with ``row_number() == 1``; Spark plans that as a partial ``WindowGroupLimit`` before
the shuffle, so a product repeated many times on one day is cut to one row per map task
before it reaches the single task of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import duckdb_sql as S

from scarcity import schemas
from scarcity.functions import (
    clean_name,
    clean_status,
    file_date_from_name,
    is_blank,
    parse_iso_date,
    strip_ws,
    title_case,
)

KEY = ("product_name", "date_scraped")
ARCHIVE_ORDER = ("ingested_at", "file_name", "line_no")
LINE_KEY = ("file_name", "line_no", "ingested_at")

# Quarantine reasons of archive lines, in the order they are checked.
BAD_DATE = "bad_date"
DATE_MISMATCH = "date_mismatch"
BLANK_NAME = "blank_name"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending). Null keys group together."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_blank_names(df: DataFrame, column: str = "product_name") -> DataFrame:
    """Rows whose name is not null, empty or only white space; the rows are unchanged."""
    return df.where(~is_blank(column))


def clean_values(df: DataFrame) -> DataFrame:
    """Clean ``product_name`` and ``status`` in place.

    Names are stripped in a step of their own: title-casing looks at its text several times, and would
    strip it anew each time."""
    return (df.withColumn("product_name", strip_ws("product_name"))
              .withColumns({"product_name": title_case("product_name"), "status": clean_status("status")}))


def clean_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Clean names and statuses, drop blank names, and keep the first row by ``order`` per
    cleaned name and date.

    A cleaned name is empty exactly when the raw name is blank, so blank rows are dropped
    on the raw name: the filter then costs one strip instead of a second title-casing when
    the optimizer pushes it below the projection."""
    return keep_first(clean_values(drop_blank_names(df)), KEY, order)


def typed_archive_lines(archive: DataFrame) -> DataFrame:
    """Archive lines with ``date_scraped`` parsed as a date (null when not ``yyyy-mm-dd``)."""
    return archive.withColumn("date_scraped", parse_iso_date("date_scraped"))


def clean_snapshot(archive: DataFrame) -> DataFrame:
    """Snapshot rows from archive lines: one per cleaned name and date, the line first by
    ``(ingested_at, file_name, line_no)`` winning whatever its status."""
    return clean_typed_lines(typed_archive_lines(archive))


def clean_typed_lines(lines: DataFrame) -> DataFrame:
    """As :func:`clean_snapshot`, from lines whose date is parsed already."""
    return clean_rows(lines, ARCHIVE_ORDER).select(
        "product_name", "status", "date_scraped", "source", "file_name", "line_no")


def normalize_names(archive: DataFrame) -> DataFrame:
    """Every distinct raw name with its cleaned form. Names are de-duplicated first, so the
    cleaning runs once per distinct spelling."""
    raw = archive.where(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("raw_name")).distinct()
    return raw.withColumn("clean_name", clean_name("raw_name"))


def normalize_status(archive: DataFrame) -> DataFrame:
    """Every distinct raw status, null included, with its cleaned form."""
    raw = archive.select(F.col("status").alias("raw_status")).distinct()
    return raw.withColumn("clean_status", clean_status("raw_status"))


def conform_columns(df: DataFrame, target=schemas.HISTORY,
                    defaults: Sequence[str] = ("id", "created_at")) -> DataFrame:
    """Shape rows to a table's columns: matching columns (case-sensitive) are kept and cast,
    text dates parsed as ``yyyy-mm-dd``, missing columns filled with typed nulls, extras
    dropped. Columns the table fills on insert (``defaults``) are left out."""
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in defaults:
            continue
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.typeName() == "date" and df.schema[field.name].dataType.typeName() == "string":
            cols.append(parse_iso_date(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def dedupe_keep_first(history: DataFrame) -> DataFrame:
    """One history row per ``(product_name, date_scraped)``: the earliest loaded, then the
    smallest id. Rows are returned unchanged."""
    return keep_first(history, KEY, ("created_at", "id"))


def distinct_lines(archive: DataFrame) -> DataFrame:
    """Archive lines with exact repeats (a file listed twice) counted once."""
    return archive.dropDuplicates(list(LINE_KEY))


def quarantine_reason(archive: DataFrame) -> Column:
    """Why an archive line cannot be loaded, or null: the first failing check among a bad
    date, a date that differs from the file's date, and a blank name. The file's date is taken from
    the column ``file_date`` if there is one, else from the file name."""
    parsed = parse_iso_date("date_scraped")
    file_date = F.col("file_date") if "file_date" in archive.columns else file_date_from_name("file_name")
    blank = F.when(is_blank("product_name"), F.lit(BLANK_NAME))
    # Nearly every line carries its file's date, and comparing texts is cheaper than parsing.
    return (F.when(F.col("date_scraped") == file_date.cast("string"), blank)
             .when(parsed.isNull(), F.lit(BAD_DATE))
             .when(parsed != file_date, F.lit(DATE_MISMATCH))
             .otherwise(blank))


def validate_archive_rows(archive: DataFrame) -> DataFrame:
    """Quarantined lines ``(file_name, line_no, ingested_at, reason)``, one per distinct
    failing line."""
    lines = distinct_lines(archive)
    return (lines.withColumn("reason", quarantine_reason(lines))
                 .where(F.col("reason").isNotNull())
                 .select(*LINE_KEY, "reason"))


def valid_archive_lines(archive: DataFrame) -> DataFrame:
    """Archive lines that pass validation, with ``date_scraped`` typed. Exact repeats are
    kept; they never change which line is first."""
    return (typed_archive_lines(archive.where(quarantine_reason(archive).isNull())))


def clean_valid_lines(archive: DataFrame) -> DataFrame:
    """Valid archive lines with cleaned names and statuses, before de-duplication."""
    return clean_values(valid_archive_lines(archive))


# -- the same results stated in DuckDB SQL over the tables, for checking ------------------
_CLEANED_LINES = f"""
SELECT {S.clean_name('product_name')} AS product_name, {S.clean_status('status')} AS status,
       {S.parse_date('date_scraped')} AS date_scraped, source, file_name, line_no, ingested_at
FROM archive_rows"""

CLEAN_SNAPSHOT_SQL = f"""
SELECT product_name, status, date_scraped, source, file_name, line_no FROM ({_CLEANED_LINES})
WHERE product_name <> ''
QUALIFY row_number() OVER (PARTITION BY product_name, date_scraped
                           ORDER BY ingested_at, file_name, line_no) = 1"""

NORMALIZE_NAMES_SQL = f"""
SELECT raw_name, {S.clean_name('raw_name')} AS clean_name
FROM (SELECT DISTINCT product_name AS raw_name FROM archive_rows WHERE product_name IS NOT NULL)"""

NORMALIZE_STATUS_SQL = f"""
SELECT raw_status, {S.clean_status('raw_status')} AS clean_status
FROM (SELECT DISTINCT status AS raw_status FROM archive_rows)"""

DROP_BLANK_NAMES_SQL = f"""
SELECT file_name, line_no, product_name, status, date_scraped, source, ingested_at FROM archive_rows
WHERE NOT {S.is_blank('product_name')}"""

CONFORM_COLUMNS_SQL = f"""
SELECT product_name, status, {S.parse_date('date_scraped')} AS date_scraped, source FROM archive_rows"""

READ_SNAPSHOT_CSV_SQL = f"""
SELECT file_name, line_no, product_name, status, {S.parse_date('date_scraped')} AS date_scraped, source
FROM archive_rows"""

DEDUPE_KEEP_FIRST_SQL = """
SELECT id, product_name, status, date_scraped, source, created_at FROM medical_products
QUALIFY row_number() OVER (PARTITION BY product_name, date_scraped ORDER BY created_at, id) = 1"""

VALIDATE_ARCHIVE_ROWS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no, ingested_at) * FROM archive_rows),
checked AS (
  SELECT file_name, line_no, ingested_at,
         CASE WHEN {S.parse_date('date_scraped')} IS NULL THEN 'bad_date'
              WHEN {S.parse_date('date_scraped')} <> {S.file_date('file_name')} THEN 'date_mismatch'
              WHEN {S.is_blank('product_name')} THEN 'blank_name' END AS reason
  FROM lines)
SELECT * FROM checked WHERE reason IS NOT NULL"""
