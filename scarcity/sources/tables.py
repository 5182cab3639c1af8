"""Read the four tables of the monitoring system from a folder of Parquet datasets.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of files, partitioned or
not). Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scarcity import labels


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot history ``medical_products``."""
    return read_table(spark, folder, labels.HISTORY_TABLE)


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored alerts ``alert_log``."""
    return read_table(spark, folder, labels.ALERT_TABLE)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the daily CSV archive, one row per line of each delivered file."""
    return read_table(spark, folder, labels.ARCHIVE_TABLE)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily CSV files as received, one whole text per row."""
    return read_table(spark, folder, "csv_files")


def kept_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages kept from the runs behind the stored history."""
    return read_table(spark, folder, "kept_pages")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetch of a feed's listing page, with the raw HTML."""
    return read_table(spark, folder, labels.PAGES_TABLE)
