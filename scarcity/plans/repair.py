"""Repair of a store's history and alert log in one change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scarcity import labels, schemas
from scarcity.functions import clean_status
from scarcity.operators.cleaning import KEY
from scarcity.operators.snapshots import date_list
from scarcity.plans.jobs import store_over
from scarcity.plans.store import ShortageStore
from scarcity.session import cut_lineage


def repair_history_on(store: ShortageStore) -> DataFrame:
    """Relabel old statuses, keep only the earliest loaded row per product and date, and make the log
    hold exactly the alerts that the repaired history supports.

    Only days with faults are written again, all in one change, so a stop midway leaves everything as it
    was. Dropped rows are kept in the side table ``dropped_rows``, removed alerts in ``withdrawn_alerts``.
    Returns, per date of either table, ``rows_dropped, rows_relabelled, alerts_removed, alerts_corrected,
    alerts_added``; a second repair changes nothing and returns zeros.

    Faults show in product, date and status alone, so whole rows are shuffled only for the days that
    have some."""
    columns = schemas.HISTORY.fieldNames()
    history = store.history()
    repeat = F.row_number().over(Window.partitionBy(*KEY).orderBy("status")) > 1
    listed = history.select(*KEY, "status", repeat.alias("repeat"))
    listed = cut_lineage(listed.withColumn(
        "faulty", F.col("repeat") | ~F.col("status").eqNullSafe(clean_status("status"))))
    faulty = date_list(listed.where("faulty"))
    days = sorted({*date_list(listed), *date_list(store.alerts(), "triggered_at")})
    on_faulty_day = F.col("date_scraped").isin(faulty)

    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("created_at", "id"))
    rows = history.where(on_faulty_day | F.col("date_scraped").isNull()).select(*columns, place.alias("place"))
    rows = rows.withColumn("right_status", clean_status("status"))
    rows = cut_lineage(rows.withColumn("fault", F.when(F.col("place") > 1, "dropped").when(
        ~F.col("status").eqNullSafe(F.col("right_status")), "relabelled")))
    kept = rows.where("place = 1").withColumn("status", F.col("right_status")).select(*columns)
    repaired = listed.where(~on_faulty_day).select(*KEY, "status").union(kept.select(*KEY, "status"))
    with store.change():
        if faulty:
            store.put(labels.HISTORY_TABLE, kept.where(on_faulty_day), "date_scraped", faulty)
            store.put("dropped_rows", rows.where("fault = 'dropped'").select(*columns), "date_scraped")
        alerts = store.revise_alerts(repaired, days)

    def of(what: str, name: str):
        return F.count_if(F.col("what") == what).alias(name)

    return (listed.select("date_scraped", F.lit(None).cast("string").alias("what"))
            .union(rows.select("date_scraped", "fault")).union(alerts.select("triggered_at", "change"))
            .groupBy("date_scraped").agg(
                of("dropped", "rows_dropped"), of("relabelled", "rows_relabelled"), of("removed", "alerts_removed"),
                of("corrected", "alerts_corrected"), of("added", "alerts_added")))


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's history and alert log, in a new store layered over them."""
    return repair_history_on(store_over(spark, folder, "repair"))
