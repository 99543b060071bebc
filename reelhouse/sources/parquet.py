"""Reading the stored input tables.

Every table is one Parquet dataset named ``<name>.parquet`` below a base
folder. Readers return lazy DataFrames, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.listings import RAW_LISTING_COLUMNS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def raw_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine raw columns of the site's CSV export, as scraped."""
    return read_table(spark, base_dir, "listings").select(*RAW_LISTING_COLUMNS)


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All listing columns: the nine raw ones plus source_file and scraped_at."""
    return read_table(spark, base_dir, "listings")
