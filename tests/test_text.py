"""The cleaning expressions against Python's own string methods."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scarcity.functions import clean_name, clean_status, is_blank, parse_iso_date, strip_ws, title_case

ALPHABET = (string.ascii_letters + string.digits + " -/'(),.%\t\n"
            + "\xa0　\x1c\x1fºªßñÑáÁéüÜçÇøØæœ")


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_title_case_examples(spark):
    values = ["tc-99m", "x-2a/b", "1ºa", "o'neil'S (5MG) ácido", "strasse-ß", "ÁCIDO fólico", "99mtc-kit", "", None]
    expected = [None if v is None else v.title() for v in values]
    assert run(spark, values, title_case) == expected
    assert run(spark, ["tc-99m"], title_case) == ["Tc-99M"]


def test_strip_matches_python(spark):
    values = ["\t pad \n", "\xa0name　", "\x1cx\x1f", " inner  space ", "​zero​", ""]
    assert run(spark, values, strip_ws) == [v.strip() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_clean_name_matches_python(spark, values):
    assert run(spark, values, clean_name) == [v.strip().title() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abzABZ019 -'(@[`{~", max_size=12), min_size=1, max_size=200))
def test_ascii_names_match_python(spark, values):
    titled = [v.title() for v in values]
    assert run(spark, values + titled, clean_name) == [v.strip().title() for v in values + titled]


def test_clean_name_is_idempotent(spark):
    values = ["  tc-99m vial ", "ß-straße", "o'brel 1ºa", "ÑORAL   x"]
    once = run(spark, values, clean_name)
    assert run(spark, once, clean_name) == once


def test_status_relabel(spark):
    values = ["Resolved", " Resolved Shortage ", "resolved", "Currently in Shortage", "Resolved Resolved", None]
    assert run(spark, values, clean_status) == [
        "Resolved Shortage", "Resolved Shortage", "resolved", "Currently in Shortage",
        "Resolved Shortage Resolved Shortage", None]
    once = run(spark, values, clean_status)
    assert run(spark, once, clean_status) == once


def test_blank_names(spark):
    values = [None, "", "  ", "\t\n", "\xa0　", "x", " x "]
    assert run(spark, values, is_blank) == [True, True, True, True, True, False, False]


def test_parse_iso_date(spark):
    values = ["2025-05-06", "2025/05/06", "2025-02-30", "06-05-2025", "", None, "2025-5-6"]
    out = run(spark, values, parse_iso_date)
    assert [None if d is None else d.isoformat() for d in out] == ["2025-05-06", None, None, None, None, None, None]
