"""Missing-value profile and the sparse-column filter built on it.

The whole profile is one aggregate over the table: a row count plus one
``count(column)`` per column, computed in a single scan with partial
aggregation on every task. Only one row reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

PROFILE_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("nulls", LongType(), False),
    StructField("null_pct", DoubleType(), True),
])

SPARSE_REPORT_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("kept", BooleanType(), False),
])


def _null_count_columns(df: DataFrame):
    return [F.count(F.lit(1)).alias("__rows")] + [
        (F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"__n{i}")
        for i, c in enumerate(df.columns)
    ]


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, rows, nulls, null_pct.

    Lazy: a single aggregate, unpivoted to one row per column. ``null_pct``
    is ``100 * nulls / rows`` and NULL for an empty table. Empty strings
    and whitespace count as present.
    """
    agg = df.agg(*_null_count_columns(df))
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]
    out = agg.select(F.col("__rows").alias("rows"), F.inline(F.array(*entries)))
    return out.select(
        F.col("position").cast("int"), "column_name", "rows", "nulls",
        F.when(F.col("rows") > 0, F.col("nulls") * 100.0 / F.col("rows")).alias("null_pct"),
    )


@dataclass(frozen=True)
class NullCounts:
    """Row count and per-column NULL counts of one table, in column order."""

    rows: int
    nulls: dict[str, int]


def count_nulls(df: DataFrame) -> NullCounts:
    """Eager: run the single-scan profile and bring its one row back."""
    row = df.agg(*_null_count_columns(df)).first()
    return NullCounts(int(row["__rows"]),
                      {c: int(row[f"__n{i}"]) for i, c in enumerate(df.columns)})


def sparse_columns(counts: NullCounts, max_null_pct: float) -> list[str]:
    """Columns whose NULL share is strictly above ``max_null_pct`` percent.

    Compared exactly as ``nulls * 100 > limit * rows``; an empty table keeps
    every column.
    """
    if not 0 <= max_null_pct <= 100:
        raise ValueError(f"null percentage limit must lie in 0..100, got {max_null_pct!r}")
    if counts.rows == 0:
        return []
    return [c for c, n in counts.nulls.items() if n * 100 > max_null_pct * counts.rows]


def drop_sparse_columns(df: DataFrame, max_null_pct: float) -> tuple[DataFrame, DataFrame]:
    """Drop columns with more than ``max_null_pct`` percent NULLs.

    Eager: the output schema depends on the data, so one aggregate runs while
    the plan is built. Returns the table without those columns and a report
    with one row per input column (position, column_name, kept).
    """
    if not 0 <= max_null_pct <= 100:
        raise ValueError(f"null percentage limit must lie in 0..100, got {max_null_pct!r}")
    sparse = set(sparse_columns(count_nulls(df), max_null_pct))
    spark = SparkSession.getActiveSession() or df.sparkSession
    report = spark.createDataFrame(
        [(i + 1, c, c not in sparse) for i, c in enumerate(df.columns)], SPARSE_REPORT_SCHEMA)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in sparse]
    return df.select(*kept), report
