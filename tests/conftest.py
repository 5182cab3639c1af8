import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from scarcity import schemas


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("scarcity-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scarcity-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("medical_products", "alert_log", "archive_rows", "listing_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


D = dt.date
A, R, X = "Currently in Shortage", "Resolved Shortage", "Discontinued"

# A made-up history of eight products over four stored dates (a gap of two days between
# 03-02 and 03-05 and of three before 03-09): a product that never changes, one resolving
# across the gap, one arriving seven days before the last date, a relapse, a return after
# an absence, a resolution after an absence, a single observation, and null and unknown
# statuses.
HAND_MADE = {
    "Alpha": [A, A, A, A],
    "Bravo": [A, A, R, R],
    "Charlie": [None, A, A, A],
    "Delta": [A, R, A, R],
    "Echo": [A, None, A, None],
    "Foxtrot": [A, None, R, None],
    "Golf": [None, None, None, A],
    "Hotel": ["<null>", A, X, None],
}
HAND_DATES = [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 5), D(2024, 3, 9)]


@pytest.fixture(scope="session")
def hand_history(spark):
    rows, next_id = [], 1
    for name, statuses in HAND_MADE.items():
        for day, status in zip(HAND_DATES, statuses):
            if status is None:
                continue
            rows.append((next_id, name, None if status == "<null>" else status, day,
                         "https://listing.example/shortages", dt.datetime(2024, 3, 10, 8, 0)))
            next_id += 1
    return spark.createDataFrame(rows, schemas.HISTORY)
