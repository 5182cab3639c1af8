"""Silent feeds and the risk of a shortage's end, on made-up pages and histories."""

import datetime as dt
import random

from scarcity import schemas
from scarcity.operators.risk import shortage_risk
from scarcity.session import run_dir
from scarcity.streaming.feed_watch import FeedWatch

A, R = "Currently in Shortage", "Resolved Shortage"
T0 = dt.datetime(2025, 7, 1, 9)
LISTED = "<table id='cont'><tr><th>h</th></tr><tr><td><a>i</a><a>Alpha</a></td><td>x</td></tr></table>"


def test_each_silence_raises_one_alarm(spark):
    # Feed, hours until arrival, and whether the page lists anything.
    pages = [(1, 0, True), (1, 24, True), (1, 48, False), (1, 61, True), (1, 97, True), (2, 0, False), (2, 30, False), (2, 36, False),
             (2, 37, True), (3, 10, True), (3, 60, False), (3, 60, False), (3, 130, False), (1, 130, True)]
    rows = [(i, feed, "u", T0.date(), T0, T0 + dt.timedelta(hours=h), 200 if ok else 503, LISTED if ok else None)
            for i, (feed, h, ok) in enumerate(pages)]
    root = run_dir(spark, "test-watch")
    for number, (low, high) in enumerate([(0, 50), (50, 100), (100, 200)]):
        part = [r for r, (_, h, _) in zip(rows, pages) if low <= h < high]
        spark.createDataFrame(part, schemas.LISTING_PAGES).coalesce(1).write.parquet(f"{root}/landing/{number}")
        watch = FeedWatch(spark, f"{root}/landing", f"{root}/watch")  # goes on from the checkpoint
        watch.start().awaitTermination()
    watch.process_batch(spark.createDataFrame(part, schemas.LISTING_PAGES), 2)  # the last micro-batch once more
    hours = lambda t: None if t is None else (t - T0).total_seconds() / 3600
    found = sorted((r.feed_id, hours(r.silent_since), hours(r.alarm_at), hours(r.resumed_at), r.unusable_pages) for r in watch.silences().collect())
    assert found == [(1, 24, 60, 61, 1), (2, 0, 36, 37, 2), (2, 37, 73, None, 0), (3, 10, 46, None, 3)]
    assert sorted((r.feed_id, hours(r.silent_since), r.batch_id) for r in watch.alarms().collect()) == [
        (1, 24, 1), (2, 0, 0), (2, 37, 1), (3, 10, 0)]


def test_risk_learns_from_ended_weeks_only(spark):
    r, day0 = random.Random(1), dt.date(2025, 1, 1)
    rows = []
    for product in range(150):  # made-up shortages, of which young ones end sooner
        start, length = r.randrange(60), r.choice((3, 5, 40, 60))
        rows += [(f"P{product}", A if d < start + length else R, day0 + dt.timedelta(days=d))
                 for d in range(start, min(start + length + 2, 71)) if d != 33]
    columns = "product_name string, status string, date_scraped date"
    out = shortage_risk(spark.createDataFrame(rows, columns)).collect()
    state, last = {(p, d): s for p, s, d in rows}, max(d for *_, d in rows)
    dates = {d for *_, d in rows}
    weeks = [last - dt.timedelta(days=7 * k) for k in range(10)]
    weeks = [w for w in weeks if w in dates and (w == last or (w - min(dates)).days >= 28)]
    assert {(x.as_of, x.product_name) for x in out} == {(d, p) for (p, d), s in state.items() if s == A and d in weeks} and len(weeks) > 5
    for x in out:
        start = x.as_of
        while state.get((x.product_name, max(d for d in dates if d < start)) if start > min(dates) else None) == A:
            start = max(d for d in dates if d < start)
        later = [state.get((x.product_name, x.as_of + dt.timedelta(days=k))) == R for k in range(1, 8)]
        assert x.days_short == (x.as_of - start).days and x.resolved == (None if x.as_of == last else any(later))
        assert 0 <= x.probability <= 1
    cut = weeks[2]
    early = shortage_risk(spark.createDataFrame([x for x in rows if x[2] <= cut], columns)).where(f"as_of = '{cut}'").collect()
    assert {(x.product_name, round(x.probability, 9)) for x in early} == {(x.product_name, round(x.probability, 9)) for x in out if x.as_of == cut}
