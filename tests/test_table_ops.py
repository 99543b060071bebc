"""Table steps: names, NULLs, blanks, repeats and the sparse-column filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.columns import (blank_as_null, drop_column, explode_list,
                                         normalize_columns, normalized_name)
from reelhouse.operators.profile import drop_sparse_columns, null_profile
from reelhouse.operators.rows import drop_duplicates, drop_null_rows
from reelhouse.plans.table_steps import column_name_report


def test_normalized_name():
    assert normalized_name(" A-b ") == "a_b"
    assert normalized_name(" A-b ", strip=False) == "_a_b_"
    assert normalized_name("RunTime") == "runtime"
    assert normalized_name("ONE-LINE") == "one_line"
    assert normalized_name("a--b  c") == "a__b__c"


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A-b` int, `a b` int")
    with pytest.raises(ValueError, match="A-b"):
        normalize_columns(df)


def test_normalize_columns_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "MOVIES int, `ONE-LINE` int, RunTime int")
    once = normalize_columns(df)
    assert once.columns == ["movies", "one_line", "runtime"]
    assert normalize_columns(once).columns == once.columns


def test_column_name_report(spark):
    df = spark.createDataFrame([(1, 2)], "` ONE-LINE ` int, `YEAR` int")
    rows = [tuple(r) for r in column_name_report(df, strip=False).collect()]
    assert rows == [(1, " ONE-LINE ", "_one_line_"), (2, "YEAR", "year")]


def test_blank_as_null_only_touches_exact_empty_strings(spark):
    df = spark.createDataFrame([("", " ", [""], 1)], "a string, b string, c array<string>, d int")
    row = blank_as_null(df).first()
    assert (row.a, row.b, row.c, row.d) == (None, " ", [""], 1)
    assert blank_as_null(blank_as_null(df)).collect() == blank_as_null(df).collect()


def test_blank_as_null_listed_columns(spark):
    df = spark.createDataFrame([("", "")], "a string, b string")
    row = blank_as_null(df, ["a"]).first()
    assert (row.a, row.b) == (None, "")


def test_drop_null_rows_keeps_empty_strings(spark):
    df = spark.createDataFrame([("x", 1.0), (None, 1.0), ("y", float("nan")), ("", 2.0)],
                               "s string, f double")
    assert sorted(r.s for r in drop_null_rows(df).collect()) == ["", "x"]


def test_drop_duplicates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (" a", "a"), ("a", "a")],
                               "x string, y string")
    assert drop_duplicates(df).count() == 3


def test_drop_column_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert drop_column(df, "nope").columns == ["a"]


def test_sparse_columns_limit_is_strict(spark):
    rows = [(None, None), (None, 1), (1, 1), (1, 1)]
    df = spark.createDataFrame(rows, "two_nulls int, one_null int")
    kept, report = drop_sparse_columns(df, 25)
    assert kept.columns == ["one_null"]
    assert [tuple(r) for r in report.orderBy("position").collect()] == [
        (1, "two_nulls", False), (2, "one_null", True)]


def test_sparse_columns_exact_percentage_is_kept(spark):
    df = spark.range(100).select(F.when(F.col("id") < 7, None).otherwise(F.col("id")).alias("c"))
    kept, _ = drop_sparse_columns(df, 7)
    assert kept.columns == ["c"]


def test_sparse_columns_empty_table_keeps_everything(spark):
    df = spark.createDataFrame([], "a int, b int")
    kept, _ = drop_sparse_columns(df, 0)
    assert kept.columns == ["a", "b"]


@pytest.mark.parametrize("limit", [-1, 101])
def test_sparse_columns_rejects_bad_limits(spark, limit):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match=str(limit)):
        drop_sparse_columns(df, limit)


def test_null_profile_is_one_scan(spark):
    df = spark.createDataFrame([("", None), (None, None), ("x", 1)], "a string, b int")
    rows = [tuple(r) for r in null_profile(df).orderBy("position").collect()]
    assert rows == [(1, "a", 3, 1, 100 / 3), (2, "b", 3, 2, 200 / 3)]
    plan = null_profile(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string")
    assert [tuple(r) for r in null_profile(df).collect()] == [(1, "a", 0, 0, None)]


def test_explode_list_drops_null_and_empty_arrays(spark):
    df = spark.createDataFrame([("m", ["a", "a"]), ("n", []), ("o", None), (None, ["b"])],
                               "movies string, star array<string>")
    got = sorted((r.movies or "", r.star) for r in explode_list(df, "star", ["movies"]).collect())
    assert got == [("", "b"), ("m", "a"), ("m", "a")]
