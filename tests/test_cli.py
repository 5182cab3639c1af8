"""The command line, run in-process against the small tables."""

import os

from scarcity.__main__ import _named_queries, main
from scarcity.session import run_dir


def test_every_named_query_is_offered():
    names = _named_queries()
    assert {"shortage_span", "detect_alerts_all_dates", "run_daily_ingest", "backfill_archive"} <= set(names)


def test_query_command_writes_output(spark, small):
    out = run_dir(spark, "test-cli")
    assert main(["query", "shortage_span", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(small, "medical_products.parquet")) \
        .where("status = 'Currently in Shortage'").select("product_name").distinct().count()


def test_daily_run_command(spark, small):
    store = run_dir(spark, "test-cli-store")
    assert main(["daily-run", "--tables", small, "--store", store]) == 0
    assert main(["alerts", "--tables", small, "--store", store]) == 0
    assert spark.read.parquet(os.path.join(store, "medical_products")).count() > 0
