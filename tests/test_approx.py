"""Approximate queries against their exact counterparts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from scarcity.operators import archive as ar
from scarcity.operators import history as hi
from scarcity.sources import tables

from tests.conftest import duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_products_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    approx = {r.date_scraped: r.products for r in
              ar.approx_distinct_products_per_date(tables.archive_lines(spark, folder)).collect()}
    exact = dict(duck_over(folder).sql(ar.EXACT_DISTINCT_PRODUCTS_PER_DATE_SQL).fetchall())
    assert set(approx) == set(exact)
    close = sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_span_quantiles_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    history = tables.history(spark, folder)
    spans = sorted(r.dias_en_escasez for r in hi.shortage_span(history).collect())
    n = len(spans)
    for row in hi.approx_span_quantiles(history).collect():
        exact_rank = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, v in enumerate(spans) if v == row.days]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_span_quantiles_all_equal(spark, hand_history):
    one = hand_history.where(F.col("product_name").isin("Foxtrot", "Golf", "Hotel"))
    assert [r.days for r in hi.approx_span_quantiles(one).collect()] == [0.0, 0.0, 0.0]
