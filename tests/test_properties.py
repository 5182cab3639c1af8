"""Properties across operators: partitioning does not change results, empty input works."""

import pytest

from scarcity import schemas
from scarcity.operators import alerts as al
from scarcity.operators import archive as ar
from scarcity.operators import cleaning as cl
from scarcity.operators import dashboard as db
from scarcity.operators import history as hi
from scarcity.operators import snapshots as sn
from scarcity.sources import tables

ON_HISTORY = [al.detect_alerts_all_dates, hi.shortage_episodes, hi.status_change_pairs,
              hi.adjacent_status_changes, hi.product_presence_summary, cl.dedupe_keep_first]
ON_ARCHIVE = [cl.clean_snapshot, cl.validate_archive_rows, ar.conflicting_duplicates,
              ar.archive_snapshot_rows, ar.feed_disagreement]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("op", ON_HISTORY, ids=lambda f: f.__name__)
def test_history_results_do_not_depend_on_partitioning(spark, small, op):
    history = tables.history(spark, small)
    assert rows(op(history.repartition(1))) == rows(op(history.repartition(7, "id")))


@pytest.mark.parametrize("op", ON_ARCHIVE, ids=lambda f: f.__name__)
def test_archive_results_do_not_depend_on_partitioning(spark, small, op):
    archive = tables.read_table(spark, small, "archive_rows")
    assert rows(op(archive.repartition(1))) == rows(op(archive.repartition(5, "line_no")))


EMPTY_OK = [
    hi.shortage_span, hi.long_running_shortages, hi.daily_summary, hi.active_trend,
    hi.top_shortage_products, hi.recent_active, hi.recent_resolved, hi.product_history,
    hi.status_change_pairs, hi.adjacent_status_changes, hi.relapse_products, hi.shortage_episodes,
    hi.time_to_resolution, hi.product_presence_summary, hi.history_quality_report,
    hi.approx_span_quantiles, sn.latest_snapshot, sn.snapshot_on, sn.previous_snapshot_date,
    sn.missing_snapshot_dates, al.detect_alerts_all_dates, al.new_shortage_alerts,
    al.resolved_shortage_alerts, al.detect_alerts, db.distinct_statuses, db.status_class,
    db.filter_status, db.search_products, db.browse_latest, db.last_seen_active,
    db.last_seen_resolved, db.history_feed, cl.dedupe_keep_first, hi.active_count_latest,
]


@pytest.mark.parametrize("op", EMPTY_OK, ids=lambda f: f.__name__)
def test_empty_history(spark, op):
    assert op(spark.createDataFrame([], schemas.HISTORY)).count() == 0


def test_empty_archive(spark):
    empty = spark.createDataFrame([], schemas.ARCHIVE_LINES)
    for op in ON_ARCHIVE + [cl.normalize_names, ar.late_arrivals, ar.feed_overlap,
                            ar.approx_distinct_products_per_date]:
        assert op(empty).count() == 0
    assert cl.normalize_status(empty).count() == 0
