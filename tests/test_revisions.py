"""History and alerts as they were known, repairs and misspelled names, on made-up rows and pages."""

import datetime as dt

from pyspark.sql import functions as F

from scarcity import schemas
from scarcity.operators.misspellings import misspelled_products
from scarcity.operators.revisions import alert_revisions, history_as_known
from scarcity.plans import repair
from scarcity.plans.repair import repair_history_on
from scarcity.plans.store import ShortageStore
from scarcity.session import cut_lineage, run_dir

A, R, X = "Currently in Shortage", "Resolved Shortage", "Discontinued"
T0, D = dt.datetime(2025, 7, 1, 9), dt.date

# Day fetched, hours from then to arrival, and what the page lists.
PAGES = [(0, 1, [("Alpha", A), ("Beta", A)]), (0, 60, [("Alpha", R), ("Delta", A)]), (1, 1, [("Alpha", R), ("Gamma", A)]),
         (1, 90, [("Beta", R), ("Alpha", A)]), (2, 70, [("Alpha", A), ("Beta", A)]), (3, 1, [("Alpha", R), ("Beta", A)]),
         (3, 2, [("Gamma", R), ("Delta", X)]), (0, -1, [("Beta", X)]), (4, 1, [("Alpha", A), ("Beta", R)]), (2, 69, [])]


def page_table(spark):
    rows = []
    for number, (day, hours, products) in enumerate(PAGES):
        lines = "".join(f"<tr><td><a>i</a><a>{n}</a></td><td>{s}</td></tr>" for n, s in products)
        fetched = T0 + dt.timedelta(days=day, minutes=-number)
        rows.append((number, 1, "u", fetched.date(), fetched, T0 + dt.timedelta(days=day, hours=hours), 200,
                     f"<table id='cont'><tr><th>h</th></tr>{lines}</table>"))
    return rows, spark.createDataFrame(rows, schemas.LISTING_PAGES)


def state_at(rows, moment):
    """History and alerts from the pages received by then."""
    history = {}
    for row in sorted((r for r in rows if r[5] <= moment), key=lambda r: (r[4], r[0])):
        for name, status in PAGES[row[0]][2]:
            history.setdefault((name, row[3]), status)
    dates = sorted({d for _, d in history})
    alerts = set()
    for before, day in zip(dates, dates[1:]):
        for name, status in [(n, s) for (n, d), s in history.items() if d == day]:
            if status == A and (name, before) not in history:
                alerts.add((name, "nueva_escasez", day))
            if status == R and history.get((name, before)) == A:
                alerts.add((name, "escasez_resuelta", day))
    return history, alerts


def test_revisions_equal_the_state_of_every_moment(spark):
    rows, pages = page_table(spark)
    known = history_as_known(pages)
    spans, revisions = known.collect(), alert_revisions(known).collect()
    for moment in sorted({r[5] for r in rows}):
        history, alerts = state_at(rows, moment)
        now = [r for r in spans if r.known_from <= moment and (r.known_until is None or r.known_until > moment)]
        assert {(r.product_name, r.date_scraped): r.status for r in now} == history and len(now) == len(history)
        held = [r for r in revisions if r.raised_at <= moment and (r.withdrawn_at is None or r.withdrawn_at > moment)]
        assert sorted((r.product_name, r.alert_type, r.triggered_at) for r in held) == sorted(alerts)
    assert any(r.withdrawn_at for r in revisions) and len({r[:4] for r in revisions}) == len(revisions)
    ends = {(r[0], r[1], r[2], r.withdrawn_at) for r in revisions}
    assert not any((*r[:3], r.raised_at) in ends for r in revisions)  # unbroken spans are one row


def test_repair_is_one_change_and_happens_once(spark):
    d1, d2, d3, at = D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), dt.datetime(2025, 1, 9)
    history = spark.createDataFrame(
        [(1, "Alpha", A, d1, "u", at), (2, "Alpha", "Resolved", d2, "u", at), (3, "Alpha", A, d2, "u", at), (4, "Beta", A, d2, "u", at),
         (5, "Beta", A, d3, "u", at), (6, "Beta", R, d3, None, dt.datetime(2025, 1, 8)), (7, "Gamma", None, d1, "u", at)], schemas.HISTORY)
    log = spark.createDataFrame(
        [(1, "Beta", "nueva_escasez", None, d2), (2, "Beta", "nueva_escasez", "Beta entró en escasez el 2025-01-02", d2),
         (3, "Alpha", "nueva_escasez", "x", D(2025, 1, 5))], schemas.ALERTS)
    root = run_dir(spark, "test-repair")
    history.write.parquet(f"{root}/h")
    log.write.parquet(f"{root}/a")
    store = ShortageStore(spark, f"{root}/store", f"{root}/h", f"{root}/a")
    assert sorted(map(tuple, repair_history_on(store).collect())) == [
        (d1, 0, 0, 0, 0, 0), (d2, 1, 1, 1, 1, 1), (d3, 1, 0, 0, 0, 1), (D(2025, 1, 5), 0, 0, 1, 0, 0)]
    assert {(r.id, r.status) for r in store.history().collect()} == {(1, A), (2, R), (4, A), (6, R), (7, None)}
    assert sorted((r.product_name, r.alert_type, r.triggered_at, r.message) for r in store.alerts().collect()) == [
        ("Alpha", "escasez_resuelta", d2, "Alpha resolvió su escasez el 2025-01-02"),
        ("Beta", "escasez_resuelta", d3, "Beta resolvió su escasez el 2025-01-03"),
        ("Beta", "nueva_escasez", d2, "Beta entró en escasez el 2025-01-02")]
    assert {r.id for r in store.side_table("dropped_rows", schemas.HISTORY, "date_scraped").collect()} == {3, 5}
    assert {r.id for r in store.side_table("withdrawn_alerts", schemas.ALERTS, "triggered_at").collect()} == {2, 3}
    before = len(store._commits("medical_products"))
    assert all(sum(r[1:]) == 0 for r in repair_history_on(store).collect()) and len(store._commits("medical_products")) == before


def test_repair_of_odd_rows_takes_whole_rows_of_faulty_days_only(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(repair, "cut_lineage", lambda df: taken.append(cut_lineage(df)) or taken[-1])
    d1, d2, d3, at = D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), dt.datetime(2025, 1, 9)
    # Without a name, without a date, with a repeated id, and without a load time.
    rows = [(1, "Alpha", A, d1, "u", at), (2, None, A, d2, "u", at), (2, None, A, d2, "u", at), (3, "Beta", None, d2, "u", at),
            (4, "Beta", A, d2, "u", None), (5, "Gamma", "Resolved", None, "u", at), (6, "Gamma", A, None, "u", at), (7, "Alpha", " ", d3, None, at),
            (8, "Delta", R, d1, "u", at), (9, "Beta", R, D(2025, 1, 4), "u", at)]
    root = run_dir(spark, "test-repair-odd")
    spark.createDataFrame(rows, schemas.HISTORY).write.parquet(f"{root}/h")
    store = ShortageStore(spark, f"{root}/store", f"{root}/h")
    found = {r[0]: tuple(r[1:]) for r in repair_history_on(store).collect()}
    assert found == {None: (1, 1, 0, 0, 0), d1: (0, 0, 0, 0, 0), d2: (2, 0, 0, 0, 2), d3: (0, 1, 0, 0, 0), D(2025, 1, 4): (0, 0, 0, 0, 0)}
    assert sorted((r.id, r.status) for r in store.history().where("date_scraped IS NOT NULL").collect()) == [
        (1, A), (2, A), (4, A), (7, ""), (8, R), (9, R)]
    assert {r.date_scraped for df in taken if "source" in df.columns for r in df.collect()} == {None, d2, d3}


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_equal_all_pairs(spark):
    names = ["Alpha 5 mg", "Alpha 6 mg", "Alhpa 5 mg", "alpha 5mg", "Alpa 5 mg", "Beta", "Betta", "Bet", "B", "Ab", "Xbeta1", "Beta1x",
             "Calcium Ñame vial", "Calcum Name vial", "Calcium Name vials", "alpha five", "lpha five x", None, ""]
    listed = [(n, D(2025, 1, 1 + k)) for i, n in enumerate(names) for k in range(i % 3 + 1)] + [("Beta", None), ("Bet", D(2025, 1, 3))]
    groups = {}
    for name, day in listed:
        if name:
            group = groups.setdefault(name.replace(" ", "").lower(), (set(), set()))
            group[0].add(name)
            group[1].add(day)
    want = set()
    for a, (a_names, a_days) in groups.items():
        for b, (b_names, b_days) in groups.items():
            if min(a_names) < min(b_names) and plain_edits(a, b) <= 2 and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]:
                want.add((min(a_names), min(b_names), plain_edits(a, b), *(len(d - {None}) for d in (a_days, b_days, a_days & b_days))))
    out = misspelled_products(spark.createDataFrame(listed, "product_name string, date_scraped date"))
    assert {tuple(r) for r in out.collect()} == want and len(want) == out.count() > 8


def test_names_are_made_once_per_spelling(spark):
    """A product's days are those of all its spellings, whose names are made of the spellings alone."""
    listed = [("alpha vial", D(2025, 1, d % 20 + 1), True) for d in range(200)] + [("ALPHA  VIAL", D(2025, 1, 30), True), (" ", D(2025, 1, 1), True),
              ("Alpa Vial", D(2025, 1, 3), False), ("Alpa Vial", None, False), ("Alpa Vial", D(2025, 2, 1), False), (None, None, True)]
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def cleaned(name):
        made.add(1)
        return name and name.strip().title()

    name = F.when(F.col("raw"), cleaned("product_name")).otherwise(F.col("product_name"))
    out = misspelled_products(spark.createDataFrame(listed, "product_name string, date_scraped date, raw boolean"), name=name)
    assert [tuple(r) for r in out.collect()] == [("Alpa Vial", "Alpha  Vial", 1, 2, 21, 1)]
    assert made.value <= 5
