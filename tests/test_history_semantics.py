"""Operators over a hand-made history whose answers are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from scarcity.operators import alerts as al
from scarcity.operators import dashboard as db
from scarcity.operators import history as hi
from scarcity.operators import snapshots as sn

D = dt.date
AS_OF = D(2024, 3, 9)


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hand_history_has_23_rows(hand_history):
    assert hand_history.count() == 23


def test_new_alerts_all_dates(hand_history):
    out = al.detect_alerts_all_dates(hand_history).where(F.col("alert_type") == "nueva_escasez")
    assert pairs(out, "product_name", "triggered_at") == [
        ("Charlie", D(2024, 3, 2)), ("Echo", D(2024, 3, 5)), ("Golf", D(2024, 3, 9))]


def test_resolved_alerts_all_dates(hand_history):
    out = al.detect_alerts_all_dates(hand_history).where(F.col("alert_type") == "escasez_resuelta")
    assert pairs(out, "product_name", "triggered_at") == [
        ("Bravo", D(2024, 3, 5)), ("Delta", D(2024, 3, 2)), ("Delta", D(2024, 3, 9))]


def test_one_date_rules_equal_all_dates(hand_history):
    every = al.detect_alerts_all_dates(hand_history)
    for day in (D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 5), D(2024, 3, 9)):
        one = al.detect_alerts(hand_history, day)
        assert sorted(one.collect()) == sorted(every.where(F.col("triggered_at") == day).collect())


def test_first_date_raises_nothing(hand_history):
    assert al.detect_alerts(hand_history, D(2024, 3, 1)).count() == 0


def test_alert_messages(hand_history):
    row = al.new_shortage_alerts(hand_history, AS_OF).first()
    assert row.message == "Golf entró en escasez el 2024-03-09"
    row = al.resolved_shortage_alerts(hand_history, D(2024, 3, 5)).first()
    assert row.message == "Bravo resolvió su escasez el 2024-03-05"


def test_status_change_pairs_count_per_product(hand_history):
    out = hi.status_change_pairs(hand_history).groupBy("product_name").count()
    assert pairs(out, "product_name", "count") == [("Bravo", 4), ("Delta", 4), ("Foxtrot", 1), ("Hotel", 1)]


def test_status_change_pairs_multiply_repeated_rows(spark, hand_history):
    extra = hand_history.where((F.col("product_name") == "Foxtrot") & (F.col("date_scraped") == D(2024, 3, 1)))
    doubled = hand_history.unionByName(extra.withColumn("id", F.lit(99).cast("bigint")))
    foxtrot = hi.status_change_pairs(doubled).where(F.col("product_name") == "Foxtrot")
    assert foxtrot.count() == 2


def test_shortage_span(hand_history):
    out = hi.shortage_span(hand_history)
    assert [(r.product_name, r.dias_en_escasez) for r in out.collect()] == [
        ("Alpha", 8), ("Charlie", 7), ("Delta", 4), ("Echo", 4), ("Bravo", 1),
        ("Foxtrot", 0), ("Golf", 0), ("Hotel", 0)]


def test_long_running_includes_exactly_seven_days(hand_history):
    out = hi.long_running_shortages(hand_history, AS_OF)
    assert sorted(r.product_name for r in out.collect()) == [
        "Alpha", "Bravo", "Charlie", "Delta", "Echo", "Foxtrot", "Hotel"]


def test_daily_summary(hand_history):
    out = hi.daily_summary(hand_history)
    assert [(r.fecha.day, r.total_registros, r.en_escasez, r.resueltos) for r in out.collect()] == [
        (9, 5, 3, 2), (5, 7, 4, 2), (2, 5, 4, 1), (1, 6, 5, 0)]


def test_recent_windows(hand_history):
    assert hi.recent_active(hand_history, AS_OF).count() == 11
    assert hi.recent_resolved(hand_history, AS_OF).count() == 5


def test_top_products(hand_history):
    out = hi.top_shortage_products(hand_history)
    assert [(r.product_name, r.veces_en_escasez) for r in out.collect()] == [
        ("Alpha", 4), ("Charlie", 3), ("Bravo", 2), ("Delta", 2), ("Echo", 2),
        ("Foxtrot", 1), ("Golf", 1), ("Hotel", 1)]


def test_last_seen(hand_history):
    active = [(r.product_name, r.date_scraped.day) for r in db.last_seen_active(hand_history).collect()]
    assert active == [("Alpha", 9), ("Charlie", 9), ("Golf", 9), ("Delta", 5), ("Echo", 5),
                      ("Bravo", 2), ("Hotel", 2), ("Foxtrot", 1)]
    resolved = [(r.product_name, r.date_scraped.day) for r in db.last_seen_resolved(hand_history).collect()]
    assert resolved == [("Bravo", 9), ("Delta", 9), ("Foxtrot", 5)]


def test_previous_snapshot_date_skips_gaps(hand_history):
    out = {r.date_scraped: r.previous_date for r in sn.previous_snapshot_date(hand_history).collect()}
    assert out == {D(2024, 3, 1): None, D(2024, 3, 2): D(2024, 3, 1),
                   D(2024, 3, 5): D(2024, 3, 2), D(2024, 3, 9): D(2024, 3, 5)}


def test_missing_snapshot_dates(hand_history):
    out = sorted(r.missing_date.day for r in sn.missing_snapshot_dates(hand_history).collect())
    assert out == [3, 4, 6, 7, 8]


def test_shortage_episodes(hand_history):
    out = hi.shortage_episodes(hand_history)
    got = sorted((r.product_name, r.episode_start.day, r.episode_end.day, r.snapshots, r.ended_by)
                 for r in out.collect())
    assert got == [
        ("Alpha", 1, 9, 4, "open"), ("Bravo", 1, 2, 2, "resolved"), ("Charlie", 2, 9, 3, "open"),
        ("Delta", 1, 1, 1, "resolved"), ("Delta", 5, 5, 1, "resolved"), ("Echo", 1, 1, 1, "absent"),
        ("Echo", 5, 5, 1, "absent"), ("Foxtrot", 1, 1, 1, "absent"), ("Golf", 9, 9, 1, "open"),
        ("Hotel", 2, 2, 1, "other")]


def test_time_to_resolution(hand_history):
    out = sorted((r.product_name, r.episode_start.day, r.resolved_on.day, r.days_to_resolve)
                 for r in hi.time_to_resolution(hand_history).collect())
    assert out == [("Bravo", 1, 5, 4), ("Delta", 1, 2, 1), ("Delta", 5, 9, 4)]


def test_adjacent_changes_and_relapses(hand_history):
    changes = hi.adjacent_status_changes(hand_history)
    hotel = [(r.fecha_anterior.day, r.estado_anterior, r.estado_actual)
             for r in changes.where(F.col("product_name") == "Hotel").orderBy("fecha_actual").collect()]
    assert hotel == [(1, None, "Currently in Shortage"), (2, "Currently in Shortage", "Discontinued")]
    relapses = [(r.product_name, r.relapses, r.last_relapse.day) for r in hi.relapse_products(hand_history).collect()]
    assert relapses == [("Delta", 1, 5)]


def test_empty_history_gives_empty_or_zero(spark):
    from scarcity import schemas
    empty = spark.createDataFrame([], schemas.HISTORY)
    assert al.detect_alerts_all_dates(empty).count() == 0
    assert al.detect_alerts(empty).count() == 0
    assert hi.active_count_latest(empty).count() == 0
    assert hi.active_count_on(empty).first().total_escasez == 0
    assert sn.missing_snapshot_dates(empty).count() == 0
    assert sn.latest_snapshot(empty).count() == 0
    kpi = db.kpi_summary(empty, spark.createDataFrame([], "id bigint"))
    assert tuple(kpi.first()) == (0, 0, 0, 0)


def test_alerts_on_selected_dates(spark, hand_history):
    every = al.detect_alerts_all_dates(hand_history)
    for days in ([D(2024, 3, 5)], [D(2024, 3, 2), D(2024, 3, 9)], [D(2024, 3, 1)]):
        dates = spark.createDataFrame([(d,) for d in days], "date_scraped date")
        got = sorted(al.detect_alerts_on_dates(hand_history, dates).collect())
        assert got == sorted(every.where(F.col("triggered_at").isin(days)).collect())


def test_alert_coverage(spark, hand_history):
    expected = al.detect_alerts_all_dates(hand_history)
    # A made-up log: 03-02 lost in a crash, 03-05 stored twice, one stray alert on 03-09.
    stored = (expected.where(F.col("triggered_at") != D(2024, 3, 2))
              .unionByName(expected.where(F.col("triggered_at") == D(2024, 3, 5)))
              .unionByName(spark.createDataFrame([("Zulu", "nueva_escasez", "x", D(2024, 3, 9))],
                                                 "product_name string, alert_type string, message string, triggered_at date")))
    out = {r.triggered_at.day: (r.expected, r.stored, r.repeated, r.unexpected)
           for r in al.alert_coverage(hand_history, stored).collect()}
    assert out == {2: (2, 0, 0, 0), 5: (2, 2, 2, 0), 9: (2, 2, 0, 1)}
