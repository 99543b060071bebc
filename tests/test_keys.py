"""Dense surrogate keys: equal to a global row number, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.operators.keys import assign_dense_ids


def _names(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    # Invented names, with NULL, empty, padded and non-ASCII values.
    pool = ["", " a", "a", "A", "é", "é", "Zoë", "zz", None]
    names = {("".join(rng.choice("abcXYZ ñ") for _ in range(rng.randint(1, 6))),)
             for _ in range(n)}
    return sorted(names | {(p,) for p in pool}, key=lambda t: (t[0] is not None, t[0] or ""))


def test_ids_equal_global_row_number(spark):
    df = spark.createDataFrame(_names(3000, 1), "name string")
    got = assign_dense_ids(df, ["name"], partitions=7)
    assert got.rows == df.count()
    expected = df.select(F.row_number().over(Window.orderBy(F.asc_nulls_first("name")))
                         .alias("id"), "name")
    assert sorted(map(tuple, got.df.collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, expected.collect()), key=lambda r: r[0])


def test_ids_ignore_input_partitioning(spark):
    df = spark.createDataFrame(_names(2000, 2), "name string")
    a = {r.name: r.id for r in assign_dense_ids(df.repartition(1), ["name"], partitions=3).df.collect()}
    b = {r.name: r.id for r in assign_dense_ids(df.repartition(13), ["name"], partitions=11).df.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_composite_keys_and_empty_input(spark):
    df = spark.createDataFrame([(1, "b"), (None, "a"), (1, None), (0, "z")], "k int, s string")
    got = [(r.id, r.k, r.s) for r in assign_dense_ids(df, ["k", "s"], partitions=2).df.collect()]
    assert sorted(got) == [(1, None, "a"), (2, 0, "z"), (3, 1, None), (4, 1, "b")]
    empty = assign_dense_ids(spark.createDataFrame([], "k int"), ["k"])
    assert empty.rows == 0 and empty.df.count() == 0


def test_keys_plan_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame(_names(100, 3), "name string")
    plan = assign_dense_ids(df, ["name"]).df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
