"""Value-level behaviour of the cleaning expressions, with ANSI on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import text as T

CASES = [
    ("parse_int", "1,234,567", 1234567),
    ("parse_int", " 12 ", 12),
    ("parse_int", "-7.9", -7),
    ("parse_int", ".5", 0),
    ("parse_int", "7.", 7),
    ("parse_int", "", None),
    ("parse_int", "1e3", None),
    ("parse_int", "N/A", None),
    ("parse_int", "3,000,000,000", None),
    ("parse_int", "-", None),
    ("parse_int", None, None),
    ("parse_float", "1,234.5", 1234.5),
    ("parse_float", "6,1", 61.0),
    ("parse_float", "$7.5M", None),
    ("parse_float", "", None),
    ("parse_float", " 7.5\t", 7.5),
    ("parse_float", "1.5f", None),
    ("strip_text", "\n a\nb  ", "ab"),
    ("strip_text", " a\t\r\n", "a\t\r"),
    ("strip_text", " x ", " x "),
    ("strip_text", "", ""),
    ("genre_list", "\nNoir, Western    ", ["Noir", "Western"]),
    ("genre_list", "Noir,Western", ["Noir,Western"]),
    ("genre_list", "\n   ", [""]),
    ("genre_list", "Noir,  Western", ["Noir", " Western"]),
    ("director_list", "\n  Director:\nAda\n| \n  Stars:\nBo\n", ["Ada"]),
    ("director_list", "Directors:\nAda, \nAda\n| ", ["Ada", "Ada"]),
    ("director_list", "Director: Ada | ", [" Ada "]),
    ("director_list", "Director:\nAda\n", None),
    ("director_list", "Stars:\nBo\n", None),
    ("cast_list", "Director:\nAda\n| \n  Stars:\nBo, \nCy\n", ["Bo", "Cy"]),
    ("cast_list", "Star:\n\nBo \n", ["Bo"]),
    ("cast_list", "Stars:\nBo, Jr.\n", ["Bo", "Jr."]),
    ("cast_list", "Stars: Bo", None),
    ("cast_list", "Stars:\r\nBo", None),
    ("cast_list", "Stars:\n  \n", None),
]

YEAR_CASES = [
    ("(1999)", 1999, None),
    ("(1999– )", 1999, None),
    ("(1999–2004)", 1999, 2004),
    ("(1999-2004)", 1999, None),
    ("(I) (1999 TV Special)", 1999, None),
    ("(II)", None, None),
    ("1999", None, None),
    (None, None, None),
]


@pytest.fixture(params=["false", "true"], ids=["ansi-off", "ansi-on"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(getattr(T, fn)("v")).collect()]


@pytest.mark.parametrize("fn", sorted({c[0] for c in CASES}))
def test_value_cases(spark, ansi, fn):
    cases = [(v, want) for f, v, want in CASES if f == fn]
    got = _apply(spark, fn, [v for v, _ in cases])
    for (value, want), have in zip(cases, got):
        if isinstance(want, float):
            assert have == pytest.approx(want), value
        else:
            assert have == want, (fn, value)


def test_year_range(spark, ansi):
    df = spark.createDataFrame([(y,) for y, _, _ in YEAR_CASES], "y string")
    got = df.select(T.start_year("y"), T.end_year("y")).collect()
    assert [tuple(r) for r in got] == [(s, e) for _, s, e in YEAR_CASES]


def test_cast_list_keeps_first_thousand_characters(spark):
    df = spark.createDataFrame([("Stars:\n" + "x" * 1500,)], "v string")
    (names,) = df.select(T.cast_list("v")).first()
    assert names == ["x" * 1000]


def test_regex_extract_gives_empty_string_without_match(spark):
    df = spark.createDataFrame([("$12.34M",), ("n/a",), (None,)], "v string")
    got = [r[0] for r in df.select(T.regex_extract("v", r"\$([0-9.]+)M")).collect()]
    assert got == ["12.34", "", None]


def test_collapse_whitespace_keeps_no_break_space(spark):
    df = spark.createDataFrame([("\na \t\r b c",)], "v string")
    assert df.select(T.collapse_whitespace("v")).first()[0] == " a b c"


def test_split_list_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a, b, ",), ("",), ("a,b",)], "v string")
    got = [r[0] for r in df.select(T.split_list("v")).collect()]
    assert got == [["a", "b", ""], [""], ["a,b"]]


def test_fold_name_ignores_case_and_spacing(spark):
    df = spark.createDataFrame([("  Ada  LOVELACE ",), ("ada lovelace",), ("STRASSE",),
                                ("straße",)], "v string")
    got = [r[0] for r in df.select(T.fold_name("v")).collect()]
    assert got[0] == got[1] == "ada lovelace"
    assert got[2] == got[3]


def test_strip_text_is_idempotent(spark):
    df = spark.createDataFrame([("\n  a \n b  ",), (" \t ",), (None,)], "v string")
    once = df.select(T.strip_text("v").alias("v"))
    twice = once.select(T.strip_text("v").alias("v"))
    assert once.collect() == twice.collect()


def test_number_text_ends_where_the_text_ends(spark):
    row = spark.createDataFrame([("12\u0085",)], "t string").select(
        T.parse_int("t").alias("i"), T.parse_float("t").alias("f")).first()
    assert (row.i, row.f) == (None, None)
