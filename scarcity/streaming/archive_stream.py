"""Clean and count archive lines incrementally as archive files arrive.

A file stream reads each newly landed archive file once (the source's checkpoint records
which files were read). Every micro-batch goes through ``foreachBatch``:

1. lines failing validation are dropped; the rest are cleaned, and per cleaned name and
   date the line first by ``(ingested_at, file_name, line_no)`` is kept;
2. keys already in the snapshot sink are dropped, so a late line for a written key never
   rewrites it; the sink is read only for the dates of the micro-batch (partition pruned);
3. the new rows are appended to the sink, partitioned by date;
4. the per-date counts of ACTIVE and RESOLVED rows are recomputed from the sink for the
   dates the micro-batch touched, and those date partitions of the counts table are
   replaced.

The sink itself is the de-duplication state, so no key set is held in memory and there is
no lateness limit: a file landing weeks after its date (the archive's late files arrive up
to 20 days late) still counts. Replaying a micro-batch after a failure re-runs steps 2 to 4
against what is already written, which writes no key twice and recomputes the same counts,
so a restart from the checkpoint neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scarcity import labels, schemas
from scarcity.operators.cleaning import ARCHIVE_ORDER, KEY, clean_valid_lines, keep_first
from scarcity.operators.snapshots import date_list
from scarcity.plans.store import by_partition
from scarcity.sources.archive_csv import parsed_csv_files

SNAPSHOT_COLUMNS = ("product_name", "status", "date_scraped", "source", "file_name", "line_no")


def clean_batch(lines: DataFrame) -> DataFrame:
    """Valid, cleaned lines, one per cleaned name and date, the first by arrival order."""
    return keep_first(clean_valid_lines(lines), KEY, ARCHIVE_ORDER).select(*SNAPSHOT_COLUMNS)


SNAPSHOTS = "product_name string, status string, date_scraped date, source string, file_name string, line_no bigint"
COUNTS = "date_scraped date, active_products bigint, resolved_products bigint"


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """What was written so far; a folder without rows is an empty table."""
    try:
        df = spark.read.schema(SNAPSHOTS).parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return None
        raise


def daily_counts(snapshots: DataFrame) -> DataFrame:
    """Per date, snapshot rows ACTIVE and RESOLVED."""
    return snapshots.groupBy("date_scraped").agg(
        F.count_if(F.col("status") == labels.ACTIVE).alias("active_products"),
        F.count_if(F.col("status") == labels.RESOLVED).alias("resolved_products"))


class ArchiveStream:
    """A restartable stream from a landing folder of archive files to a snapshot sink and a
    per-date counts table. ``file_format`` is ``parquet`` for files of archive lines, or ``csv``
    for the daily CSV files themselves, whose broken records are left out."""

    def __init__(self, spark: SparkSession, landing: str, sink: str, counts: str, checkpoint: str,
                 file_format: str = "parquet", max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.sink = sink
        self.counts = counts
        self.checkpoint = checkpoint
        self.file_format = file_format
        self.max_files_per_trigger = max_files_per_trigger

    def _source(self) -> DataFrame:
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.file_format != "csv":
            return reader.format(self.file_format).schema(schemas.ARCHIVE_LINES).load(self.landing)
        files = reader.text(self.landing, wholetext=True).select(
            F.lit(0).alias("file_id"), F.col("value").alias("content"),
            F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -1)).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"))
        return parsed_csv_files(files).where("reason IS NULL").select(*schemas.ARCHIVE_LINES.fieldNames())

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        rows = clean_batch(lines).persist()
        try:
            # A micro-batch's dates: at most one value per calendar day. Filtering the
            # date-partitioned sink with them reads only those partitions.
            dates = date_list(rows)
            written = _read_parquet(spark, self.sink)
            if written is not None:
                existing = written.where(F.col("date_scraped").isin(dates)).select(*KEY)
                rows_new = rows.join(existing, list(KEY), "left_anti")
            else:
                rows_new = rows
            (by_partition(rows_new.select(*SNAPSHOT_COLUMNS), "date_scraped").write.mode("append")
                     .partitionBy("date_scraped").parquet(self.sink))
            touched = spark.read.schema(SNAPSHOTS).parquet(self.sink).where(F.col("date_scraped").isin(dates))
            (daily_counts(touched).write.mode("overwrite")
                                  .option("partitionOverwriteMode", "dynamic")
                                  .partitionBy("date_scraped").parquet(self.counts))
        finally:
            rows.unpersist()

    def start(self, available_now: bool = True) -> StreamingQuery:
        writer = (self._source().writeStream.foreachBatch(self.process_batch)
                                .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def snapshots(self) -> DataFrame:
        """Everything written to the snapshot sink."""
        return self.spark.read.schema(SNAPSHOTS).parquet(self.sink).select(*SNAPSHOT_COLUMNS)

    def counts_table(self) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(self.counts).select("date_scraped", "active_products", "resolved_products")
