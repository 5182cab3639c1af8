"""Listing view panels: status choice, search and latest listing, on made-up rows."""

import datetime as dt

import pytest

from scarcity import schemas
from scarcity.operators import dashboard as db

D = dt.date


@pytest.fixture(scope="module")
def listing(spark):
    rows = [(1, "Ácido Fólico (5 Mg) [Vial]", " Currently in Shortage ", D(2025, 1, 2), "u", None),
            (2, "Sodium Chloride Injection", "Resolved Shortage", D(2025, 1, 2), "u", None),
            (3, "Potassium Sodium Inj.", "Resolved", D(2025, 1, 2), None, None),
            (4, "Sodiumx Injection", None, D(2025, 1, 1), "u", None),
            (5, "Other", "resolved shortage", D(2025, 1, 2), "u", None)]
    return spark.createDataFrame(rows, schemas.HISTORY)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_filter_status_strips_and_matches_exactly(listing):
    assert ids(db.filter_status(listing)) == [1]
    assert ids(db.filter_status(listing, "Resolved Shortage")) == [2]
    assert ids(db.filter_status(listing, "Todos")) == [1, 2, 3, 4, 5]
    assert db.filter_status(listing).first().status == "Currently in Shortage"


def test_search_is_a_case_folded_regex(listing):
    assert ids(db.search_products(listing, "sodium inj")) == [3]
    assert ids(db.search_products(listing, "ÁCIDO")) == [1]
    assert ids(db.search_products(listing, "ácido")) == [1]
    assert ids(db.search_products(listing, "sodium.{1,2}inj")) == [3, 4]
    assert ids(db.search_products(listing, "sodium")) == [2, 3, 4]
    assert ids(db.search_products(listing, "")) == [1, 2, 3, 4, 5]


def test_search_literal_mode(listing):
    assert ids(db.search_products(listing, "[vial]", literal=True)) == [1]
    assert ids(db.search_products(listing, "inj.", literal=True)) == [3]
    assert ids(db.search_products(listing, "(5 mg)", literal=True)) == [1]


def test_invalid_pattern_is_an_error(listing):
    with pytest.raises(Exception):
        db.search_products(listing, "(").collect()


def test_browse_latest(listing):
    out = db.browse_latest(listing, "Todos", "sodium")
    assert sorted((r.id, r.status_class) for r in out.collect()) == [(2, "resolved"), (3, "other")]
    out = db.browse_latest(listing, "Currently in Shortage")
    assert [(r.id, r.status, r.status_class) for r in out.collect()] == [(1, "Currently in Shortage", "active")]


def test_status_classes(listing):
    got = {r.status: r.status_class for r in db.status_class(listing).collect()}
    assert got == {"Currently in Shortage": "active", "Resolved Shortage": "resolved", "Resolved": "other",
                   None: "other", "resolved shortage": "other"}
