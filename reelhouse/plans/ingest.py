"""Resumable, file-by-file loading of delivered listing files into staging.

Files are loaded in delivery order: by their earliest ``received_at`` in
the delivery log, then by path; files the log does not know come last, by
path. Every file gets a dense ``load_order``.

Files are small and many, so consecutive ones are written together, about
``BATCH_ROWS`` rows at once:

1. the rows of each file are written into its own ``load_order`` partition
   of the staging table with dynamic partition overwrite, so writing a file
   again replaces exactly its partition;
2. every file written is then entered in the progress log.

A run skips every file in the progress log. A stop between steps 1 and 2
just means those files are written again on resume, replacing their own
partitions, so no row is lost or repeated. The driver only handles the file
list.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.operators.keys import assign_dense_ids
from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import listings, read_table

PROGRESS_SCHEMA = "path string, rows bigint, load_order int"
#: Rows written at once, about; a larger file is written alone.
BATCH_ROWS = 2_000_000


def load_plan(rows: DataFrame, files: DataFrame) -> DataFrame:
    """(path, rows, load_order) for each distinct source_file of ``rows``."""
    counts = rows.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"))
    first = files.groupBy("path").agg(F.min("received_at").alias("__first"))
    planned = counts.join(first, "path", "left").select(
        "path", "rows", F.col("__first").isNull().alias("__unlisted"), "__first")
    keyed = assign_dense_ids(planned, ["__unlisted", "__first", "path"],
                             id_col="load_order", id_type="int")
    return keyed.df.select("path", "rows", "load_order")


def _committed(spark: SparkSession, progress_dir: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_dir)
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def _batches(files: list[Row], files_per_batch: int | None) -> Iterator[list[Row]]:
    """Consecutive files: ``files_per_batch`` each, or else up to ``BATCH_ROWS`` rows."""
    batch, rows = [], 0
    for file in files:
        full = len(batch) == files_per_batch if files_per_batch else rows + file["rows"] > BATCH_ROWS
        if batch and full:
            yield batch
            batch, rows = [], 0
        batch.append(file)
        rows += file["rows"]
    if batch:
        yield batch


def ingest_files(spark: SparkSession, rows: DataFrame, files: DataFrame, staging_dir: str,
                 progress_dir: str, files_per_batch: int | None = 1,
                 max_batches: int | None = None) -> DataFrame:
    """Load every not-yet-committed file; returns the progress log.

    ``files_per_batch`` files are written at once; with None, as many as have about ``BATCH_ROWS`` rows.
    ``max_batches`` stops the run early (as a stop would); calling again
    with the same folders resumes.
    """
    # Loaded files keep their order; files that came since are numbered after them.
    done = _committed(spark, progress_dir)
    last = done.agg(F.max("load_order")).first()[0] or 0
    new = rows.join(done.select(F.col("path").alias("source_file")), "source_file", "left_anti")
    plan = load_plan(new, files).withColumn("load_order", (F.col("load_order") + last).cast("int"))
    for n, batch in enumerate(_batches(plan.orderBy("load_order").collect(), files_per_batch)):
        if max_batches is not None and n >= max_batches:
            break
        # The range of paths reaches the Parquet scan, so a batch reads only
        # the row groups that may hold its files.
        paths = [f["path"] for f in batch]
        chosen = plan.where(F.col("load_order").between(batch[0]["load_order"], batch[-1]["load_order"]))
        (rows.where(F.col("source_file").between(min(paths), max(paths)))
         .join(chosen.select(F.col("path").alias("source_file"), "load_order"), "source_file")
         .select(*rows.columns, "load_order").hint("rebalance", F.col("load_order"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_order").parquet(staging_dir))
        chosen.coalesce(1).write.mode("append").parquet(progress_dir)
    return _committed(spark, progress_dir)


def staged_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staging table with its original columns (load_order dropped)."""
    return spark.read.parquet(staging_dir).drop("load_order")


def run_resumable_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all delivered listing files into a fresh staging table."""
    job = new_job_dir(spark, "staging")
    return ingest_files(spark, listings(spark, base_dir),
                        read_table(spark, base_dir, "scrape_files"),
                        f"{job}/rows", f"{job}/progress", files_per_batch=None)


RESUMABLE_FILE_INGEST_SQL = """
WITH f AS (SELECT source_file AS path, count(*) AS rows FROM listings GROUP BY 1),
     r AS (SELECT path, min(received_at) AS first FROM scrape_files GROUP BY 1)
SELECT f.path, f.rows::BIGINT AS rows,
       row_number() OVER (ORDER BY r.first IS NULL, r.first, f.path)::INTEGER AS load_order
FROM f LEFT JOIN r ON r.path = f.path"""
