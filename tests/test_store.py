"""Loading into a store: idempotent appends, insert defaults, CSV round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scarcity import schemas
from scarcity.operators.alerts import detect_alerts_all_dates
from scarcity.plans.store import ShortageStore, fill_row_defaults, read_snapshot_csv_dir, write_snapshot_csv
from scarcity.session import run_dir

D = dt.date


def snap(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT_CSV)


def test_append_is_idempotent_per_date(spark):
    store = ShortageStore(spark, run_dir(spark, "test-store"))
    first = snap(spark, [("Alpha", "Currently in Shortage", D(2025, 1, 1), "u"),
                         ("Bravo", "Resolved Shortage", D(2025, 1, 1), "u")])
    assert store.append_snapshots(first).count() == 2
    assert store.append_snapshots(first).count() == 0
    # A new product on a stored date is blocked; only the new date is inserted.
    mixed = snap(spark, [("Charlie", "Currently in Shortage", D(2025, 1, 1), "u"),
                         ("Alpha", "Currently in Shortage", D(2025, 1, 2), "u")])
    inserted = store.append_snapshots(mixed).collect()
    assert [(r.product_name, r.date_scraped) for r in inserted] == [("Alpha", D(2025, 1, 2))]
    history = store.history()
    assert history.count() == 3
    ids = [r.id for r in history.collect()]
    assert len(set(ids)) == 3
    assert history.where(F.col("created_at").isNull()).count() == 0
    assert store.append_snapshots(snap(spark, [])).count() == 0


def test_append_layers_over_base_history(spark, small):
    store = ShortageStore(spark, run_dir(spark, "test-layer"), base_history=f"{small}/medical_products.parquet")
    base = store.history()
    latest = base.agg(F.max("date_scraped")).first()[0]
    top_id = base.agg(F.max("id")).first()[0]
    batch = snap(spark, [("Alpha", "Currently in Shortage", latest, "u"),
                         ("Alpha", "Currently in Shortage", latest + dt.timedelta(days=1), "u")])
    assert store.append_snapshots(batch).count() == 1
    added = store.history().where(F.col("date_scraped") > latest).collect()
    assert len(added) == 1 and added[0].id == top_id + 1


def test_null_required_column_fails(spark):
    store = ShortageStore(spark, run_dir(spark, "test-null"))
    bad = snap(spark, [(None, "Currently in Shortage", D(2025, 1, 1), "u")])
    with pytest.raises(Exception, match="product_name is required"):
        store.append_snapshots(bad)


def test_fill_row_defaults_ids_are_stable_and_distinct(spark):
    rows = [(f"P{i:03d}", "Currently in Shortage", D(2025, 1, 1 + i % 5), "u") for i in range(200)]
    batch = snap(spark, rows).repartition(7)
    one = {(r.product_name, r.date_scraped): r.id for r in fill_row_defaults(batch).collect()}
    two = {(r.product_name, r.date_scraped): r.id for r in fill_row_defaults(batch.repartition(3)).collect()}
    assert one == two
    assert sorted(one.values()) == list(range(1, 201))


def test_alert_append_skips_stored_keys(spark, hand_history):
    store = ShortageStore(spark, run_dir(spark, "test-alerts"))
    alerts = detect_alerts_all_dates(hand_history)
    assert store.append_alerts(alerts).count() == 6
    assert store.append_alerts(alerts).count() == 0
    assert store.alerts().count() == 6
    assert store.alerts().select("id").distinct().count() == 6


def test_csv_round_trip_and_date_replacement(spark):
    path = run_dir(spark, "test-csv")
    # Made-up names exercising quoting: commas, doubled quotes, line breaks, outer spaces.
    rows = [('Name, with comma', "Currently in Shortage", D(2025, 1, 1), "u"),
            ('Say "hello"', "Resolved Shortage", D(2025, 1, 1), "u"),
            ("two\nlines", None, D(2025, 1, 2), "u"),
            ("  padded  ", "", D(2025, 1, 2), "u")]
    write_snapshot_csv(snap(spark, rows), path)
    back = sorted(read_snapshot_csv_dir(spark, path).collect())
    expected = sorted([r if r[1] != "" else (r[0], None, r[2], r[3]) for r in rows])
    assert [tuple(r) for r in back] == expected
    write_snapshot_csv(snap(spark, [("Only", "Currently in Shortage", D(2025, 1, 2), "u")]), path)
    back = read_snapshot_csv_dir(spark, path)
    assert back.where(F.col("date_scraped") == D(2025, 1, 1)).count() == 2
    assert [r.product_name for r in back.where(F.col("date_scraped") == D(2025, 1, 2)).collect()] == ["Only"]
    header = spark.read.text(f"{path}/day=2025-01-02").first()[0]
    assert header == "product_name,status,date_scraped,source"


def test_empty_store_tables_and_sql(spark):
    store = ShortageStore(spark, run_dir(spark, "test-sql"))
    store.create_tables()
    assert store.history().count() == 0 and store.alerts().count() == 0
    store.append_snapshots(snap(spark, [("Alpha", "Currently in Shortage", D(2025, 1, 1), "u"),
                                        ("Bravo", "Resolved Shortage", D(2025, 1, 1), "u")]))
    out = store.sql("SELECT product_name FROM medical_products WHERE status = :s", s="Resolved Shortage")
    assert [r.product_name for r in out.collect()] == ["Bravo"]


def test_ids_are_reserved_before_writing(spark, small):
    store = ShortageStore(spark, run_dir(spark, "test-ids"), base_history=f"{small}/medical_products.parquet")
    top = store.history().agg(F.max("id")).first()[0]
    latest = store.history().agg(F.max("date_scraped")).first()[0]
    day = lambda k: latest + dt.timedelta(days=k)
    store.append_snapshots(snap(spark, [("A", "Currently in Shortage", day(1), "u"), ("B", "Currently in Shortage", day(1), "u")]))
    # A reservation whose rows never land (a failed write) leaves a gap, not a repeat.
    store._reserver("medical_products", store.history())(5)
    store.append_snapshots(snap(spark, [("C", "Currently in Shortage", day(2), "u")]))
    added = sorted(r.id for r in store.history().where(F.col("date_scraped") > latest).collect())
    assert added == [top + 1, top + 2, top + 8]
    ranges = spark.read.parquet(store.ids_path).orderBy("first_id").collect()
    assert [(r.first_id, r.last_id) for r in ranges] == [(top + 1, top + 2), (top + 3, top + 7), (top + 8, top + 8)]


def test_half_loaded_date_is_reloaded(spark):
    store = ShortageStore(spark, run_dir(spark, "test-reload"))
    day1 = snap(spark, [(f"P{i}", "Currently in Shortage", D(2025, 2, 1), "u") for i in range(4)])
    day2 = snap(spark, [(f"P{i}", "Resolved Shortage", D(2025, 2, 2), "u") for i in range(4)])
    store.append_snapshots(day1)
    # Simulate a load of day 2 that stopped halfway: only two of its rows were written.
    store.append_snapshots(day2.where(F.col("product_name").isin("P0", "P1")))
    assert store.append_snapshots(day2).count() == 0
    assert store.reload_dates(day2).count() == 4
    history = store.history()
    assert history.where(F.col("date_scraped") == D(2025, 2, 2)).count() == 4
    assert history.where(F.col("date_scraped") == D(2025, 2, 1)).count() == 4
    assert history.select("id").distinct().count() == 8
