"""Alarms for feeds that stop delivering usable listings.

Of every page that lands only its feed, its time of arrival and whether it lists anything are kept.
From these the silences follow, so an alarm is raised in the first micro-batch that shows it, and its
end is known once the feed delivers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scarcity import schemas
from scarcity.session import cut_lineage
from scarcity.sources.listing_html import page_stats

ARRIVALS = "page_id long, feed_id long, received_at timestamp, usable boolean, batch_id long"
ALARMS = "feed_id long, silent_since timestamp, alarm_at timestamp, batch_id long"


def silences(arrivals: DataFrame, hours: int = 36) -> DataFrame:
    """Times of more than ``hours`` without a usable page of a feed: ``feed_id, silent_since, alarm_at,
    resumed_at, unusable_pages``. A feed's first page counts as a sign of life, usable or not; a silence
    that lasts has no ``resumed_at``. ``unusable_pages`` came in during the silence."""
    feed = Window.partitionBy("feed_id").orderBy("received_at")
    moments = (arrivals.groupBy("feed_id", "received_at")
               .agg(F.bool_or("usable").alias("alive"), F.count_if(~F.col("usable")).alias("unusable"))
               .withColumn("alive", F.col("alive") | (F.row_number().over(feed) == 1))
               .withColumn("stretch", F.count_if("alive").over(feed)))
    later = F.when(~F.col("alive"), F.col("unusable"))
    stretches = (moments.groupBy("feed_id", "stretch")
                 .agg(F.min("received_at").alias("silent_since"), F.coalesce(F.sum(later), F.lit(0)).alias("unusable_pages"))
                 .withColumn("resumed_at", F.lead("silent_since").over(Window.partitionBy("feed_id").orderBy("stretch"))))
    now = arrivals.agg(F.max("received_at")).scalar()
    alarm = F.col("silent_since") + F.make_dt_interval(hours=F.lit(hours))
    return (stretches.withColumn("alarm_at", alarm).where(F.coalesce("resumed_at", now) > F.col("alarm_at"))
            .select("feed_id", "silent_since", "alarm_at", "resumed_at", "unusable_pages"))


class FeedWatch:
    """Watches pages landing in ``landing``. ``root`` keeps the arrivals, the alarms and the stream's
    checkpoint, which belong together: a stopped watch goes on where it was, without a repeated alarm."""

    def __init__(self, spark: SparkSession, landing: str, root: str, hours: int = 36):
        self.spark, self.landing, self.root, self.hours = spark, landing, root, hours

    def process_batch(self, pages: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        facts = page_stats(pages.select("page_id", "feed_id", "received_at", "html"))
        self._write(facts.select("page_id", "feed_id", "received_at", (F.col("rows_extracted") > 0).alias("usable"), number), "arrivals")
        raised = self._read("alarms", ALARMS).where(F.col("batch_id") != batch_id)
        new = silences(self.arrivals(), self.hours).join(raised, ["feed_id", "silent_since"], "left_anti")
        self._write(cut_lineage(new.select("feed_id", "silent_since", "alarm_at", number)), "alarms")

    def _write(self, rows: DataFrame, name: str) -> None:
        """A micro-batch that is run again replaces what it wrote."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.root}/{name}"))

    def _read(self, name: str, schema: str) -> DataFrame:
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def arrivals(self) -> DataFrame:
        return self._read("arrivals", ARRIVALS)

    def alarms(self) -> DataFrame:
        """Every alarm once, with the micro-batch that raised it."""
        return self._read("alarms", ALARMS)

    def silences(self) -> DataFrame:
        return silences(self.arrivals(), self.hours)

    def start(self) -> StreamingQuery:
        """Process what has landed, then stop."""
        pages = (self.spark.readStream.schema(schemas.LISTING_PAGES).option("recursiveFileLookup", "true").parquet(self.landing))
        return (pages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(availableNow=True).start())
