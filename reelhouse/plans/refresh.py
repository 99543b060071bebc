"""Full refresh: rebuild the eight warehouse tables from the listing CSV.

Order of work, so a failure never leaves a half-built warehouse behind
where it can be avoided:

1. read the CSV export (a missing path fails here, before any table is
   touched);
2. clean it and number every table, then stage all eight tables once as
   Parquet below the session's checkpoint folder;
3. check the staged tables: ids, repeated names and dangling references;
4. drop the eight tables with their data, create them typed, and load
   each from its staged copy, matching columns by name.

Step 4 is not atomic across tables (Spark has no multi-table
transaction), but it only copies finished, checked data. Ids are
repeatable, so a second run on the same input leaves identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.listings import clean_listings
from reelhouse.plans.quality import assert_integrity, integrity_violations
from reelhouse.plans.warehouse import Warehouse
from reelhouse.session import new_job_dir
from reelhouse.sources.csv import read_listing_csv
from reelhouse.sources.warehouse_tables import (WAREHOUSE_SCHEMAS, append, conform,
                                                create_tables, drop_tables, table_counts, table_rows)


def stage_warehouse(wh: Warehouse, staging_dir: str) -> dict[str, DataFrame]:
    """Write each warehouse table once, typed as stored, and read it back."""
    staged = {}
    for table, schema in WAREHOUSE_SCHEMAS.items():
        path = f"{staging_dir}/{table}"
        conform(wh.table(table), schema, table).write.mode("errorifexists").parquet(path)
        staged[table] = wh.clean.sparkSession.read.parquet(path)
    return staged


def reset_warehouse(raw: DataFrame, database: str, staging_dir: str | None = None) -> DataFrame:
    """Replace the eight tables of ``database`` by those built from raw listings.

    Earlier tables go with their data, whatever their columns; a missing one is
    no error. Returns one row per table: table_name, dropped_rows and row_count.
    """
    spark = raw.sparkSession
    staging_dir = staging_dir or new_job_dir(spark, "refresh-staging")
    clean = f"{staging_dir}/cleaned"
    clean_listings(raw).write.mode("errorifexists").parquet(clean)
    staged = stage_warehouse(Warehouse(spark.read.parquet(clean)), staging_dir)
    assert_integrity(integrity_violations(staged))
    before = table_rows(spark, database)
    drop_tables(spark, database)
    create_tables(spark, database)
    for table in WAREHOUSE_SCHEMAS:
        append(spark, staged[table], database, table)
    dropped = spark.createDataFrame(list(before.items()), "table_name string, dropped_rows bigint")
    return dropped.join(table_counts(spark, database), "table_name")


def full_refresh(spark: SparkSession, csv_path: str | list[str], database: str,
                 staging_dir: str | None = None) -> DataFrame:
    """Rebuild the warehouse in ``database`` from the listing CSV export.

    Returns one row per table with its row count after the load.
    """
    return reset_warehouse(read_listing_csv(spark, csv_path), database, staging_dir).drop("dropped_rows")
