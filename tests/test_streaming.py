"""The archive stream on made-up archive files: order, late files and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from scarcity import schemas
from scarcity.operators.cleaning import valid_archive_lines
from scarcity.session import run_dir
from scarcity.streaming.archive_stream import ArchiveStream, clean_batch, daily_counts

A, R = "Currently in Shortage", "Resolved Shortage"


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def file_rows(feed, day, landed, entries, suffix=""):
    name = f"shortages_f{feed}_{day}{suffix}.csv"
    return [(name, i + 2, n, s, d if d is not None else day, "https://feed.example/" + str(feed), landed)
            for i, (n, s, d) in enumerate(entries)]


def run_rounds(spark, stream, rounds, stop_between=False):
    for i, rows in enumerate(rounds):
        lines(spark, rows).write.parquet(f"{stream.landing}/round-{i:03d}")
        stream.start().awaitTermination()


def make_stream(spark):
    root = run_dir(spark, "test-stream")
    return ArchiveStream(spark, f"{root}/landing", f"{root}/snap", f"{root}/counts", f"{root}/ckpt")


def test_stream_equals_batch_with_late_file(spark):
    t0 = dt.datetime(2025, 5, 6, 9)
    day1 = file_rows(1, "2025-05-06", t0, [(" alpha ", "Resolved", None), ("ALPHA", A, None), ("beta", A, None)])
    day2 = file_rows(1, "2025-05-07", t0 + dt.timedelta(days=1), [("alpha", A, None), ("gamma", R, "2025/05/07")])
    # A second feed's file for the first day lands 15 days late, naming a written key.
    late = file_rows(2, "2025-05-06", t0 + dt.timedelta(days=15), [("Alpha", A, None), ("delta", A, None)])
    stream = make_stream(spark)
    run_rounds(spark, stream, [day1, day2, late])
    everything = lines(spark, day1 + day2 + late)
    batch = clean_batch(everything)
    assert sorted(stream.snapshots().collect()) == sorted(batch.collect())
    alpha = stream.snapshots().where((F.col("product_name") == "Alpha") & (F.col("date_scraped") == "2025-05-06"))
    assert [r.status for r in alpha.collect()] == [R]
    got = sorted(tuple(r) for r in stream.counts_table().collect())
    want = sorted(tuple(r) for r in daily_counts(batch).select("date_scraped", "active_products",
                                                              "resolved_products").collect())
    assert got == want
    assert valid_archive_lines(everything).count() == 6


def test_restart_neither_loses_nor_repeats(spark):
    t0 = dt.datetime(2025, 6, 1, 9)
    rounds = [file_rows(1, f"2025-06-0{i + 1}", t0 + dt.timedelta(days=i),
                        [(f"p{j}", A if (i + j) % 3 else R, None) for j in range(5)]) for i in range(4)]
    stream = make_stream(spark)
    run_rounds(spark, stream, rounds[:2])
    # A new stream object over the same folders resumes from the checkpoint.
    resumed = ArchiveStream(spark, stream.landing, stream.sink, stream.counts, stream.checkpoint)
    for i, rows in enumerate(rounds[2:], start=2):
        lines(spark, rows).write.parquet(f"{resumed.landing}/round-{i:03d}")
    resumed.start().awaitTermination()
    resumed.start().awaitTermination()
    out = resumed.snapshots()
    assert out.count() == 20
    assert out.select("product_name", "date_scraped").distinct().count() == 20
    batch = clean_batch(lines(spark, [r for rows in rounds for r in rows]))
    assert sorted(resumed.counts_table().collect()) == sorted(
        daily_counts(batch).select("date_scraped", "active_products", "resolved_products").collect())


def listing_page(names_statuses):
    rows = "".join(f"<tr><td><a>i</a><a>{n}</a></td><td>{s}</td></tr>" for n, s in names_statuses)
    return f"<html><body><table id='cont'><tr><th>h</th></tr>{rows}</table></body></html>"


def page_rows(day, page_id, names_statuses):
    fetched = dt.datetime.combine(day, dt.time(9, 0))
    return (page_id, 1, "https://feed.example/1", day, fetched, fetched, 200, listing_page(names_statuses))


def test_page_stream_equals_daily_runs(spark):
    from scarcity.plans.jobs import run_daily_ingest_on
    from scarcity.plans.store import ShortageStore
    from scarcity.streaming.ingest_stream import PageIngestStream

    days = [dt.date(2025, 7, 1) + dt.timedelta(days=i) for i in range(4)]
    listings = [[("alpha", A), ("beta", A)], [("alpha", A), ("beta", "Resolved"), ("gamma", A)],
                [("alpha", A), ("gamma", A)], [("alpha", R), ("beta", A), ("gamma", A)]]
    pages = [page_rows(d, i + 1, l) for i, (d, l) in enumerate(zip(days, listings))]

    batch_store = ShortageStore(spark, run_dir(spark, "test-daily"))
    frame = spark.createDataFrame(pages, schemas.LISTING_PAGES)
    for d in days:
        run_daily_ingest_on(batch_store, frame, d).collect()

    root = run_dir(spark, "test-page-stream")
    stream = PageIngestStream(ShortageStore(spark, f"{root}/store"), f"{root}/landing", f"{root}/ckpt")
    for i, row in enumerate(pages):
        spark.createDataFrame([row], schemas.LISTING_PAGES).write.parquet(f"{stream.landing}/round-{i}")
        stream.start().awaitTermination()
    # Replaying the last landed micro-batch changes nothing.
    stream.process_batch(spark.createDataFrame(pages[-1:], schemas.LISTING_PAGES), 99)

    cols = ["product_name", "status", "date_scraped", "source"]
    assert sorted(stream.store.history().select(*cols).collect()) == sorted(batch_store.history().select(*cols).collect())
    keys = ["product_name", "alert_type", "message", "triggered_at"]
    streamed = sorted(stream.store.alerts().select(*keys).collect())
    assert streamed == sorted(batch_store.alerts().select(*keys).collect())
    assert [(r.product_name, r.alert_type, r.triggered_at.day) for r in streamed] == [
        ("Alpha", "escasez_resuelta", 4), ("Beta", "escasez_resuelta", 2), ("Beta", "nueva_escasez", 4),
        ("Gamma", "nueva_escasez", 2)]
    runs = stream.runs().where(F.col("batch_id") < 99).orderBy("date_scraped").collect()
    assert [(r.loaded_rows, r.alerts_stored) for r in runs] == [(2, 0), (3, 2), (2, 0), (3, 2)]
