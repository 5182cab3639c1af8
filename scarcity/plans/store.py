"""The history and the alert log as date-partitioned Parquet tables.

A store is a folder holding ``medical_products`` (partitioned by ``date_scraped``),
``alert_log`` (partitioned by ``triggered_at``), the CSV ``archive`` (one directory per
date) and a ``quarantine`` of archive lines that could not be loaded. It can be layered
over read-only base tables, such as an exported history: reads see the base rows and the
store's own appended rows together, and appends never copy the base.

Loading is idempotent per date: a date already present blocks every incoming row of that
date, and alerts are skipped when their ``(product_name, alert_type, triggered_at)`` is
already stored.

Each change is written to folders of its own (``load=<id>``) and counts once the commit log names
it. The log grows by one file per change, so everything written inside ``with store.change():``, to
any of the tables, becomes visible at one moment or not at all. A change can replace whole dates,
those of the read-only base included. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scarcity import labels, schemas
from scarcity.operators.alerts import ALERT_COLUMNS, ALERT_KEY, alert_changes
from scarcity.operators.cleaning import KEY, conform_columns, keep_first
from scarcity.operators.snapshots import date_list, stored_dates
from scarcity.session import cut_lineage

SNAPSHOT_COLUMNS = ("product_name", "status", "date_scraped", "source")

# CSV dialect of the archive: doubled quotes escape a quote, values keep their outer
# spaces, empty strings are written as empty fields (and so read back as null).
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


# Id ranges handed out per table; reserved before the rows are written.
ID_RANGES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("reserved_at", T.TimestampType()),
])

# Which load wrote a day of a table, and whether it took the place of all that the day held before.
COMMITS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("load", T.StringType()),
    T.StructField("replaces", T.BooleanType()),
])

# Where a stored row stood on the fetched pages; null for rows that came another way.
PAGE_PLACE = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("row_ord", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("file_date", T.DateType()),
])


def _required(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} is required"))).otherwise(F.col(c))


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each value of ``column`` together before a write partitioned by it, so that
    a date gets a file or a few, not one per task. Adaptive execution splits large dates."""
    return df.hint("rebalance", column)


def with_sequential_ids(df: DataFrame, order: Sequence[str], start: int | Callable[[int], int],
                        id_col: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order``, distributed.

    Rows are range-partitioned and sorted on ``order``; each partition's size is counted,
    and a running sum over the (few) partition sizes gives every partition its offset. No
    window ever spans the data, and the same rows always get the same ids. The tagged rows
    are materialised in the checkpoint folder, so the ids are fixed once computed.
    ``start`` may be a function of the row count, called once, to reserve the range."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id())
                               .withColumn("_pos", F.monotonically_increasing_id()))
    if callable(start):
        start = start(tagged.count())
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: bounded by the partition count, not by the data.
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    ids = F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first")
    return numbered.withColumn(id_col, ids.cast("bigint")).drop("_part", "_pos", "_offset", "_first")


def fill_row_defaults(batch: DataFrame, start: int | Callable[[int], int] = 1,
                      loaded_at: dt.datetime | None = None, also: Sequence[str] = ()) -> DataFrame:
    """History rows from snapshot rows: a sequential ``id`` from ``start`` in
    ``(date_scraped, product_name)`` order and ``created_at`` = load time. A row missing
    ``product_name`` or ``date_scraped`` fails the job instead of being dropped. Columns named in
    ``also`` are kept behind those of the history."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    target = T.StructType([*schemas.HISTORY.fields, *(batch.schema[c] for c in also)])
    rows = conform_columns(batch, target).withColumns({c: _required(c) for c in schemas.HISTORY_REQUIRED})
    numbered = with_sequential_ids(rows, ("date_scraped", "product_name", "status", "source"), start)
    return numbered.select("id", *SNAPSHOT_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("created_at"), *also)


class ShortageStore:
    """History, alert log, CSV archive and quarantine under one folder."""

    def __init__(self, spark: SparkSession, root: str, base_history: str | None = None,
                 base_alerts: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_history = base_history
        self.base_alerts = base_alerts
        self._change: tuple[str, list[tuple]] | None = None  # the open change's load and log entries

    # -- locations --------------------------------------------------------------------
    @property
    def history_path(self) -> str:
        return f"{self.root}/{labels.HISTORY_TABLE}"

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/{labels.ALERT_TABLE}"

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def ids_path(self) -> str:
        return f"{self.root}/id_ranges"

    # -- tables -----------------------------------------------------------------------
    def create_tables(self) -> None:
        """Create the history and alert log folders if they do not exist yet, so that
        reads and appends work on an empty store."""
        for path, schema, part in ((self.history_path, schemas.HISTORY, "date_scraped"),
                                   (self.alerts_path, schemas.ALERTS, "triggered_at")):
            if self._read(path, schema) is None:
                self.spark.createDataFrame([], schema).write.mode("append").partitionBy(part).parquet(path)

    def register_views(self) -> None:
        """Expose the history and alert log as temporary views for ad hoc SQL."""
        self.history().createOrReplaceTempView(labels.HISTORY_TABLE)
        self.alerts().createOrReplaceTempView(labels.ALERT_TABLE)

    def sql(self, text: str, **args) -> DataFrame:
        """Run Spark SQL over the store's tables, with values bound as named parameters
        (``:name`` in the text) rather than pasted into it."""
        self.register_views()
        return self.spark.sql(text, args=args or None)

    # -- reads ------------------------------------------------------------------------
    def _read(self, path: str, schema) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
            df.schema
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                return None
            raise

    def _commits(self, table: str) -> list:
        """The commit log's entries of one table: at most one per day and change."""
        log = self._read(self.commits_path, COMMITS)
        return [] if log is None else log.where(F.col("table_name") == table).collect()

    def _stored(self, table: str, schema: T.StructType, day: str, base: DataFrame | None) -> DataFrame:
        """The base's rows, but for replaced days, and the rows of the loads in force."""
        entries = self._commits(table)
        since: dict[dt.date, str] = {}
        for e in entries:
            if e["replaces"]:
                since[e["day"]] = max(since.get(e["day"], ""), e["load"])
        parts = []
        if base is not None:
            # Dates are known here, so that they prune the base's partitions.
            kept = base.where(~F.col(day).isin(list(since))) if since else base
            parts.append(kept.select(*(F.col(c) if c in base.columns else F.lit(None).cast(schema[c].dataType).alias(c)
                                       for c in schema.fieldNames())))
        written = self._read(self._folder(table), T.StructType([*schema.fields, T.StructField("load", T.StringType())]))
        if written is not None and entries:
            days: dict[str, list[dt.date]] = {}
            for e in entries:
                if e["load"] >= since.get(e["day"], ""):
                    days.setdefault(e["load"], []).append(e["day"])
            every = {load: sum(e["load"] == load for e in entries) for load in days} if since else {}
            whole = [load for load in days if every.get(load, len(days[load])) == len(days[load])]
            in_force = [F.col("load").isin(whole)] if whole else []
            in_force += [(F.col("load") == load) & F.col(day).isin(days[load]) for load in days if load not in set(whole)]
            parts.append(written.where(reduce(lambda a, b: a | b, in_force, F.lit(False))).select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def _history_export(self) -> DataFrame:
        """The base history; its files never change, so they are listed once."""
        return self.spark.read.parquet(self.base_history)

    @cached_property
    def _alerts_export(self) -> DataFrame:
        return self.spark.read.parquet(self.base_alerts)

    def history(self) -> DataFrame:
        """Base and own rows; of dates that were loaded again, only the latest load's."""
        return self._stored(labels.HISTORY_TABLE, schemas.HISTORY, "date_scraped", self._base_history())

    def _base_history(self) -> DataFrame | None:
        return None if self.base_history is None else self._history_export

    def alerts(self) -> DataFrame:
        base = None if self.base_alerts is None else self._alerts_export
        return self._stored(labels.ALERT_TABLE, schemas.ALERTS, "triggered_at", base)

    def side_table(self, name: str, schema: T.StructType, day: str) -> DataFrame:
        """What changes have written beside the two tables, such as rows that a repair dropped."""
        return self._stored(name, schema, day, None)

    def _reserver(self, name: str, table: DataFrame) -> Callable[[int], int]:
        """A function that reserves ``n`` fresh ids for ``name`` and returns the first.

        The reservation is logged before any row is written, so a failed write leaves a
        gap in the ids and never a repeat. The log holds one small row per append; only
        the first reservation of a store scans the table's own ids. The reserved count is
        kept on the function as ``count``."""
        def reserve(n: int) -> int:
            reserve.count = n
            log = self._read(self.ids_path, ID_RANGES)
            top = None
            if log is not None:
                top = log.where(F.col("table_name") == name).agg(F.max("last_id")).first()[0]
            if top is None:
                top = table.agg(F.max("id")).first()[0] or 0
            if n > 0:
                row = (name, top + 1, top + n, dt.datetime.now(dt.timezone.utc))
                self.spark.createDataFrame([row], ID_RANGES).write.mode("append").parquet(self.ids_path)
            return top + 1
        reserve.count = None
        return reserve

    # -- writes -----------------------------------------------------------------------
    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    @contextmanager
    def change(self) -> Iterator[None]:
        """All writes inside the block become visible together when it ends. If it fails, or the program
        stops, none does. Reads inside the block still see the state before it."""
        if self._change is not None:  # part of a larger change
            yield
            return
        log = self._read(self.commits_path, COMMITS)
        last = None if log is None else log.agg(F.max("load")).first()[0]
        self._change = (f"{int((last or '0').split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:12]}", [])
        try:
            yield
            if self._change[1]:  # one file, which appears with a single rename
                entries = self.spark.createDataFrame(self._change[1], COMMITS)
                entries.coalesce(1).write.mode("append").parquet(self.commits_path)
        finally:
            self._change = None

    def put(self, table: str, rows: DataFrame, day: str, replaced: Iterable[dt.date] = ()) -> None:
        """Write rows, already materialised, to a table partitioned by ``day``. Nothing else stays of
        the ``replaced`` days."""
        with self.change():
            load, entries = self._change
            days, replaced = set(date_list(rows, day)), set(replaced)
            if days:
                by_partition(rows, day).write.mode("append").partitionBy(day).parquet(f"{self._folder(table)}/load={load}")
            entries += [(table, d, load, d in replaced) for d in sorted(days | replaced)]

    def append_snapshots(self, batch: DataFrame) -> DataFrame:
        """Insert the batch's rows of dates the history does not hold at all; rows of a
        stored date are skipped even when their product is new. Returns the inserted rows
        ``(product_name, status, date_scraped, source)``; an empty batch or a rerun inserts
        and returns nothing. The stored dates are one row per day and are broadcast."""
        history = self.history()
        rows = conform_columns(batch)
        return self._insert(rows.join(F.broadcast(stored_dates(history)), "date_scraped", "left_anti"), history)

    def merge_pages(self, rows: DataFrame) -> tuple[DataFrame, list[dt.date]]:
        """Take in snapshot rows with their PAGE_PLACE, of dates that may be stored in part. Per product
        and date the first row in page order stays, whenever its page arrives, as if all pages had been
        read at once. Returns all rows of the batch's dates, marked as ``new`` and, where one took a stored row's
        place, also as ``held``; and the dates that have new ones."""
        days, schema = date_list(rows), T.StructType([*schemas.HISTORY.fields, *PAGE_PLACE.fields])
        history = self._stored(labels.HISTORY_TABLE, schema, "date_scraped", self._base_history())
        held = history.where(F.col("date_scraped").isin(days)).withColumn("new", F.lit(False))
        both = held.unionByName(rows.select(*SNAPSHOT_COLUMNS, *PAGE_PLACE.fieldNames(), F.lit(True).alias("new")), True)
        both = both.withColumn("held", F.bool_or(~F.col("new")).over(Window.partitionBy(*KEY)))
        merged = cut_lineage(keep_first(both, KEY, (*PAGE_PLACE.fieldNames(), "new")))
        new = merged.where("new")
        reserve = self._reserver(labels.HISTORY_TABLE, history)
        filled = fill_row_defaults(new, start=reserve, also=PAGE_PLACE.fieldNames())
        if reserve.count == 0:
            return merged, []
        # A day is written again only where a new row takes a stored one's place.
        displaced = date_list(new.where("held"))
        stay = merged.where(~F.col("new") & F.col("date_scraped").isin(displaced)).select(*filled.columns)
        self.put(labels.HISTORY_TABLE, filled.union(stay), "date_scraped", displaced)
        return merged, date_list(new)

    def open_dates(self, rows: DataFrame) -> DataFrame:
        """The rows whose date the read-only base does not hold."""
        base = self._base_history()
        return rows if base is None else rows.join(F.broadcast(stored_dates(base)), "date_scraped", "left_anti")

    def _insert(self, new: DataFrame, history: DataFrame, replace: bool = False) -> DataFrame:
        reserve = self._reserver(labels.HISTORY_TABLE, history)
        filled = fill_row_defaults(new.select(*SNAPSHOT_COLUMNS), start=reserve)
        if reserve.count == 0:
            return self.spark.createDataFrame([], schemas.SNAPSHOT_CSV)
        self.put(labels.HISTORY_TABLE, filled, "date_scraped", date_list(filled) if replace else ())
        return filled.select(*SNAPSHOT_COLUMNS)

    def reload_dates(self, batch: DataFrame) -> DataFrame:
        """Load the batch's dates again, replacing whatever the history holds for them and nothing
        else, with fresh ids and load time. The read-only base is not changed: its rows of these dates
        are hidden from then on. Returns the loaded rows."""
        return self._insert(conform_columns(batch), self.history(), replace=True)

    def append_alerts(self, alerts: DataFrame) -> DataFrame:
        """Append alerts whose key the log does not hold yet, each once, with fresh ids.
        Returns the appended ``(product_name, alert_type, message, triggered_at)``. The
        candidates are materialised once in the checkpoint folder, so the log check, the
        numbering and the returned rows all see the same alerts."""
        log = self.alerts()
        candidates = cut_lineage(alerts.select(*ALERT_COLUMNS).dropDuplicates(list(ALERT_KEY)))
        # Only the log's partitions of the candidates' dates can hold their keys.
        logged = log.where(F.col("triggered_at").isin(date_list(candidates, "triggered_at")))
        fresh = candidates.join(logged.select(*ALERT_KEY), list(ALERT_KEY), "left_anti")
        reserve = self._reserver(labels.ALERT_TABLE, log)
        numbered = with_sequential_ids(fresh, ("triggered_at", "alert_type", "product_name"), reserve)
        if reserve.count == 0:
            return self.spark.createDataFrame([], schemas.ALERT_ROWS)
        self.put(labels.ALERT_TABLE, numbered.select(*schemas.ALERTS.fieldNames()), "triggered_at")
        return numbered.select(*ALERT_COLUMNS)

    def revise_alerts(self, history: DataFrame, days: list[dt.date]) -> DataFrame:
        """Make the log hold, on the given days, exactly the alerts that ``history`` supports, each once.
        Alerts that no longer hold are withdrawn to the side table ``withdrawn_alerts``. Returns the
        days' alerts with what became of each: see :func:`alert_changes`."""
        log = self.alerts()
        changes = cut_lineage(alert_changes(history, log.where(F.col("triggered_at").isin(days)), days))
        touched = date_list(changes.where("change <> 'kept'"), "triggered_at")
        if touched:
            stay = changes.where(F.col("change").isin("kept", "corrected") & F.col("triggered_at").isin(touched))
            added = with_sequential_ids(changes.where("change = 'added'").drop("id"), ("triggered_at", "alert_type", "product_name"),
                                        self._reserver(labels.ALERT_TABLE, log))
            columns = schemas.ALERTS.fieldNames()
            with self.change():
                self.put(labels.ALERT_TABLE, stay.select(*columns).union(added.select(*columns)), "triggered_at", touched)
                self.put("withdrawn_alerts", changes.where("change = 'removed'").select(*columns), "triggered_at")
        return changes

    def write_quarantine(self, lines: DataFrame) -> None:
        """Store quarantined archive lines with their reason, one folder per file date;
        writing a date again replaces it."""
        (by_partition(lines, "file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("file_date").parquet(self.quarantine_path))

    def quarantine(self) -> DataFrame | None:
        """The quarantined lines written so far, or None before the first write."""
        return self._read(self.quarantine_path, QUARANTINE)

    def write_archive(self, snapshots: DataFrame) -> None:
        """Write snapshot rows as UTF-8 CSV, one directory per date; writing a date again
        replaces only that date."""
        write_snapshot_csv(snapshots, self.archive_path)

    def read_archive(self) -> DataFrame:
        return read_snapshot_csv_dir(self.spark, self.archive_path)


def write_snapshot_csv(snapshots: DataFrame, path: str) -> None:
    """Write ``(product_name, status, date_scraped, source)`` as CSV with a header under
    ``<path>/day=<yyyy-mm-dd>/``. The directory key is a copy of the date, so each file
    keeps all four columns; dynamic partition overwrite replaces only the dates written."""
    (by_partition(snapshots.select(*SNAPSHOT_COLUMNS).withColumn("day", F.col("date_scraped")), "day")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .options(**CSV_OPTIONS).partitionBy("day").csv(path))


def read_snapshot_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV archive written by ``write_snapshot_csv`` with its fixed schema; quoted
    values may span lines."""
    schema = T.StructType(schemas.SNAPSHOT_CSV.fields + [T.StructField("day", T.DateType())])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
                 .csv(path).select(*SNAPSHOT_COLUMNS))
