"""Loads that arrive in parts, stop halfway or are repeated. All rows and pages are made up."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity import schemas
from scarcity.operators.alerts import detect_alerts_all_dates
from scarcity.operators.feeds import pages_to_snapshots
from scarcity.plans.jobs import backfill_archive_on, catch_up_history_on, csv_files_to_archive_on
from scarcity.plans.store import ShortageStore, write_snapshot_csv
from scarcity.session import run_dir
from scarcity.streaming.archive_stream import ArchiveStream
from scarcity.streaming.ingest_stream import PageIngestStream

A, R = "Currently in Shortage", "Resolved Shortage"
T0 = dt.datetime(2025, 7, 1, 9)


def page(spark, number, day, products):
    rows = "".join(f"<tr><td><a>i</a><a>{n}</a></td><td>{s}</td></tr>" for n, s in products)
    html = f"<table id='cont'><tr><th>Name</th><th>Status</th></tr>{rows}</table>"
    at = T0 + dt.timedelta(days=day, minutes=number)
    values = {"page_id": number, "feed_id": 1, "url": "https://feed.example/1", "fetched_on": at.date(),
              "fetched_at": at, "received_at": at, "http_status": 200, "html": html}
    return spark.createDataFrame([tuple(values[f] for f in schemas.LISTING_PAGES.fieldNames())], schemas.LISTING_PAGES)


@pytest.fixture
def store(spark):
    return ShortageStore(spark, run_dir(spark, "test-recovery"))


@pytest.fixture
def stream(store):
    return PageIngestStream(store, f"{store.root}/landing", f"{store.root}/checkpoint")


def keys(store):
    return sorted((r.product_name, r.date_scraped.day) for r in store.history().collect())


def test_pages_of_one_date_in_several_batches_are_all_stored(spark, stream, store):
    for batch, products in enumerate([[("alpha", A)], [("alpha", R), ("beta", A)], [("gamma", A)]]):
        stream.process_batch(page(spark, batch, 0, products), batch)
    assert keys(store) == [("Alpha", 1), ("Beta", 1), ("Gamma", 1)]


def test_a_stop_between_the_appends_loses_no_alert(spark, stream, store, monkeypatch):
    stream.process_batch(page(spark, 1, 0, [("alpha", A)]), 0)
    second = page(spark, 2, 1, [("alpha", R), ("beta", A)])
    with monkeypatch.context() as patch:
        patch.setattr(store, "revise_alerts", lambda history, days: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            stream.process_batch(second, 1)
    stream.process_batch(second, 1)
    stream.process_batch(second, 1)
    assert sorted((r.product_name, r.alert_type) for r in store.alerts().collect()) == [
        ("Alpha", "escasez_resuelta"), ("Beta", "nueva_escasez")]
    assert keys(store) == [("Alpha", 1), ("Alpha", 2), ("Beta", 2)]


def test_late_pages_end_in_the_state_of_one_run(spark, stream, store):
    """Eight made-up pages over four days land out of order, one or two at a time."""
    listed = [(0, [("alpha", A), ("beta", A)]), (0, [("beta", R), ("delta", A)]), (1, [("alpha", A), ("gamma", A)]),
              (1, [("alpha", R)]), (2, [("gamma", R), ("beta", A)]), (2, [("gamma", A), ("alpha", A)]),
              (3, [("beta", R), ("delta", A)]), (3, [("alpha", R), ("gamma", R)])]
    pages = [page(spark, i, day, products) for i, (day, products) in enumerate(listed)]
    for batch, numbers in enumerate([(7,), (5, 1), (0,), (6, 3), (4,), (2,), (2, 3)]):
        stream.process_batch(reduce(DataFrame.union, [pages[i] for i in numbers]), batch)
        history = store.history()
        wanted = detect_alerts_all_dates(history).select("product_name", "alert_type", "message", "triggered_at")
        assert sorted(store.alerts().select(*wanted.columns).collect()) == sorted(wanted.collect())
    columns = ["product_name", "status", "date_scraped", "source"]
    at_once = pages_to_snapshots(reduce(DataFrame.union, pages)).select(*columns)
    assert sorted(store.history().select(*columns).collect()) == sorted(at_once.collect())
    assert store.history().select("id").distinct().count() == at_once.count() and store.alerts().count() > 0
    assert stream.runs().agg(F.sum("alerts_stored") - F.sum("alerts_withdrawn")).first()[0] == store.alerts().count()
    assert stream.runs().where("alerts_withdrawn > 0").count() > 0


@pytest.mark.parametrize("base", [False, True])
def test_a_stop_during_a_reload_leaves_the_old_copy(spark, store, monkeypatch, base):
    day, lines = dt.date(2025, 7, 1), archive(spark, "2025-07-01", ["alpha", "beta"])
    backfill_archive_on(store, lines)
    if base:
        store = ShortageStore(spark, run_dir(spark, "test-stop"), base_history=store.history_path)
    again = spark.createDataFrame([("Gamma", A, day, "u")], schemas.SNAPSHOT_CSV)
    with monkeypatch.context() as patch:
        whole = store.put
        patch.setattr(store, "put", lambda *args: (whole(*args), exec("raise RuntimeError('stopped')")))
        with pytest.raises(RuntimeError), store.change():
            store.reload_dates(again)
    assert keys(store) == [("Alpha", 1), ("Beta", 1)]
    store.reload_dates(again)
    assert keys(store) == [("Gamma", 1)]


def archive(spark, day, names, date=None):
    name = f"shortages_f1_{day}.csv"
    return spark.createDataFrame([(name, i + 2, n, A, date or day, "https://feed.example/1", T0)
                                  for i, n in enumerate(names)], schemas.ARCHIVE_LINES)


@pytest.mark.parametrize("held", ["nowhere", "in the store", "in the base"])
def test_reloading_a_date_leaves_one_copy(spark, store, held):
    day, lines = dt.date(2025, 7, 1), archive(spark, "2025-07-01", ["alpha", "beta"])
    if held == "in the base":
        backfill_archive_on(store, lines)
        store = ShortageStore(spark, run_dir(spark, "test-layered"), base_history=store.history_path)
    elif held == "in the store":
        backfill_archive_on(store, lines)
    summary = backfill_archive_on(store, lines, reload=[day]).collect()
    assert [(r.snapshot_rows, r.inserted_rows) for r in summary] == [(2, 2)]
    assert keys(store) == [("Alpha", 1), ("Beta", 1)]


def test_archive_stream_survives_a_first_batch_without_valid_lines(spark):
    root = run_dir(spark, "test-stream")
    stream = ArchiveStream(spark, f"{root}/landing", f"{root}/snap", f"{root}/counts", f"{root}/ckpt")
    archive(spark, "2025-07-01", ["alpha"], date="2025/07/01").write.parquet(f"{root}/landing/a")
    stream.start().awaitTermination()
    assert stream.snapshots().count() == 0
    archive(spark, "2025-07-02", ["alpha"]).write.parquet(f"{root}/landing/b")
    stream.start().awaitTermination()
    assert [(r.product_name, r.line_no) for r in stream.snapshots().collect()] == [("Alpha", 2)]
    assert stream.counts_table().count() == 1


def test_archive_stream_reads_daily_csv_files(spark, tmp_path):
    root = run_dir(spark, "test-csv-stream")
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "shortages_f1_2025-07-01 (1).csv").write_text(
        'product_name,status,date_scraped,source\n"alpha, 5 ml",Resolved,2025-07-01,u\nbeta,x,2025-07-01\n', "utf-8")
    stream = ArchiveStream(spark, str(landing), f"{root}/snap", f"{root}/counts", f"{root}/ckpt", file_format="csv")
    stream.start().awaitTermination()
    assert [(r.product_name, r.status, r.file_name) for r in stream.snapshots().collect()] == [
        ("Alpha, 5 Ml", R, "shortages_f1_2025-07-01 (1).csv")]


def test_files_per_date_do_not_grow_with_tasks(spark):
    rows = spark.range(4000).select(
        F.concat(F.lit("p"), "id").alias("product_name"), F.lit(A).alias("status"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 5).cast("int")).alias("date_scraped"),
        F.lit("u").alias("source")).repartition(16, "product_name")
    out = run_dir(spark, "test-files")
    write_snapshot_csv(rows, out)
    files = [f for _, _, names in os.walk(out.removeprefix("file:")) for f in names if f.startswith("part-")]
    assert len(files) == 5


def test_received_csv_files_become_archive_lines(spark, store):
    content = ("﻿status,product_name,extra,date_scraped\r\n"
               '"a ""b"", c\nd", x ,1,\r\n\r\nshort,row\r\n"q"z,n,1,2025-07-01\r\n,"",1,2\n"open,x')
    files = spark.createDataFrame([(1, "f.csv", T0, content), (2, "g.csv", T0, None)],
                                  "file_id bigint, file_name string, received_at timestamp, content string")
    lines = csv_files_to_archive_on(store, files).collect()
    assert [(r.line_no, r.product_name, r.status, r.date_scraped, r.source) for r in sorted(lines, key=lambda r: r.line_no)] == [
        (2, " x ", 'a "b", c\nd', None, None), (5, None, None, "2", None)]
    broken = spark.read.parquet(f"{store.root}/broken_records").collect()
    assert sorted((r.line_no, r.reason) for r in broken) == [(3, "field_count"), (4, "text_after_quote"), (6, "open_quote")]


def test_catch_up_fills_from_archive_then_pages_once(spark, store):
    lines = archive(spark, "2025-07-01", ["alpha"])
    pages = page(spark, 1, 0, [("other", A)]).union(page(spark, 2, 1, [("alpha", R), ("beta", A)]))
    first = sorted(tuple(r) for r in catch_up_history_on(store, lines, pages).collect())
    assert first == [(dt.date(2025, 7, 1), "archive", 1, 1, 0, 0), (dt.date(2025, 7, 2), "pages", 2, 1, 1, 2)]
    again = sorted(tuple(r) for r in catch_up_history_on(store, lines, pages).collect())
    assert again == [(d, "history", n, a, r, 0) for d, _, n, a, r, _ in first]
