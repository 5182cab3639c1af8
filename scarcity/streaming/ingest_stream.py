"""The daily run as a stream: load and alert on listing pages as they are fetched.

A file stream reads newly landed page files (Parquet with the listing-page columns). Each
micro-batch's pages are extracted and cleaned into snapshot rows and merged into the
history: per product and date the row first in page order stays, whenever its page lands.
Alerts are then revised for every date that changed and for the stored date after it, so
that alerts raised too early are withdrawn. However the pages are split over micro-batches,
the stored rows and alerts are those of one run over all of them.

History and alerts of a micro-batch become visible together. A micro-batch replayed after a
failure changes nothing twice, so the checkpointed stream can be stopped and restarted at
any point. Dates that the store's read-only base holds are complete and are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scarcity import schemas
from scarcity.operators.feeds import page_snapshot_rows
from scarcity.operators.snapshots import date_calendar, date_list
from scarcity.plans.store import ShortageStore
from scarcity.session import cut_lineage

RUN_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date_scraped", T.DateType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("replaced_rows", T.LongType()),
    T.StructField("alerts_stored", T.LongType()),
    T.StructField("alerts_withdrawn", T.LongType()),
])


class PageIngestStream:
    """Pages landing in ``landing`` are loaded into ``store``; a run log of loaded and
    replaced rows and of stored and withdrawn alerts per date and micro-batch is kept in ``<store>/runs``."""

    def __init__(self, store: ShortageStore, landing: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
        self.store = store
        self.landing = landing
        self.checkpoint = checkpoint
        self.max_files_per_trigger = max_files_per_trigger

    def process_batch(self, pages: DataFrame, batch_id: int) -> None:
        arrived = cut_lineage(self.store.open_dates(page_snapshot_rows(pages)))
        before = self.store.history()
        with self.store.change():
            merged, changed = self.store.merge_pages(arrived)
            rows = merged.where("new").select("date_scraped", F.when(F.col("held"), "replaced").otherwise("loaded").alias("what"))
            if changed:
                days = date_list(merged)
                after = (before.where(~F.col("date_scraped").isin(days)).select("product_name", "status", "date_scraped")
                         .union(merged.select("product_name", "status", "date_scraped")))
                # A date's rows decide its own alerts and those of the next stored date.
                calendar = date_calendar(after).where(F.col("date_scraped").isin(changed)).select("next_date")
                alerts = self.store.revise_alerts(after, sorted({*changed, *date_list(calendar, "next_date")}))
                rows = rows.union(alerts.select("triggered_at", "change"))

            def of(what: str, name: str):
                return F.count_if(F.col("what") == what).alias(name)

            dates = date_list(arrived)
            seen = self.store.spark.createDataFrame([(d, "seen") for d in dates], "date_scraped date, what string")
            log = rows.union(seen).groupBy("date_scraped").agg(
                of("loaded", "loaded_rows"), of("replaced", "replaced_rows"), of("added", "alerts_stored"), of("removed", "alerts_withdrawn"))
            used = F.col("date_scraped").isin(dates) | (F.col("alerts_stored") + F.col("alerts_withdrawn") > 0)
            self.store.put("runs", cut_lineage(log.where(used).withColumn("batch_id", F.lit(batch_id).cast("long"))), "date_scraped")

    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = (self.store.spark.readStream.schema(schemas.LISTING_PAGES)
                      .option("recursiveFileLookup", "true"))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        writer = (reader.parquet(self.landing).writeStream.foreachBatch(self.process_batch)
                        .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
        return writer.start()

    def runs(self) -> DataFrame:
        return self.store.side_table("runs", RUN_LOG, "date_scraped")
