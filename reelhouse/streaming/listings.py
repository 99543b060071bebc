"""Structured Streaming jobs over listing rows as they arrive.

Input is a folder that receives listing files (Parquet, the raw listing
schema). Every job keeps its progress and state in a checkpoint folder, so
a stopped job restarts where it left off, and writes to a sink that
commits each micro-batch exactly once.

* :func:`start_clean_stream` - drop incomplete rows and repeats (however
  late), clean value by value, append typed rows to a Parquet table.
* :func:`start_dedup_stream` - drop exact repeats of whole raw rows, with
  state bounded by a watermark on ``scraped_at``.
* :func:`start_genre_day_counts` - rows per (UTC day, genre) with a
  watermark; a day's counts are appended once, when its window closes. Days
  still open are read from the stream's state.

Repeat detection keys rows by a SHA-256 digest of their values (as JSON,
so NULLs and field boundaries stay distinct). The state then holds 32
bytes per distinct row instead of whole synopses, and lies on disk (RocksDB),
since a row must be remembered for ever.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.functions.text import genre_list
from reelhouse.plans.listings import parse_listing_values

LATE_ALLOWANCE = "14 days"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the named values; equal rows (NULL equal to NULL) collide."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def read_listing_stream(spark: SparkSession, source_dir: str, schema: StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """Listing files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def clean_stream(stream: DataFrame, kept_columns: Sequence[str]) -> DataFrame:
    """Cleaned rows of a raw listing stream, columns fixed by ``kept_columns``.

    ``kept_columns`` are the raw columns the batch recipe keeps on the whole
    table (decided before the stream starts). Rows with a NULL in one of
    them are dropped; a row equal in all of them to an earlier row is dropped
    however late it arrives.
    """
    kept = list(kept_columns)
    complete = F.lit(True)
    for c in kept:
        complete = complete & F.col(c).isNotNull()
    unique = (stream.select(*kept).where(complete)
              .withColumn("__key", row_digest(kept)).dropDuplicates(["__key"]).drop("__key"))
    year = "year_text" if "year_text" in kept else "year"
    return parse_listing_values(unique, year)


def dedup_stream(stream: DataFrame, delay: str = LATE_ALLOWANCE) -> DataFrame:
    """First copies of whole raw rows; state expires with the watermark."""
    columns = stream.columns
    return (stream.withWatermark("scraped_at", delay)
            .withColumn("__key", row_digest(columns))
            .dropDuplicates(["__key", "scraped_at"]).drop("__key"))


def genre_day_counts(stream: DataFrame, delay: str = LATE_ALLOWANCE) -> DataFrame:
    """Rows per (UTC day, genre), each row counted once per distinct genre."""
    per_genre = (stream.where(F.col("genre").isNotNull())
                 .select("scraped_at", F.explode(F.array_distinct(genre_list("genre"))).alias("genre")))
    counts = (per_genre.withWatermark("scraped_at", delay)
              .groupBy(F.window("scraped_at", "1 day"), "genre").count())
    return counts.select(_utc_day("window.start").alias("day"), "genre", F.col("count").alias("rows"))


def _utc_day(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def start_append(df: DataFrame, sink_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream takes its settings from the session when it starts.
    conf, earlier = df.sparkSession.conf, df.sparkSession.conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if earlier is None:
            conf.unset(_STATE_STORE)
        else:
            conf.set(_STATE_STORE, earlier)


def start_clean_stream(spark: SparkSession, source_dir: str, schema: StructType,
                       kept_columns: Sequence[str], sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream; cleaned rows are appended to ``sink_dir``."""
    stream = read_listing_stream(spark, source_dir, schema, files_per_batch)
    return start_append(clean_stream(stream, kept_columns), sink_dir, checkpoint_dir,
                        available_now)


def start_dedup_stream(spark: SparkSession, source_dir: str, schema: StructType,
                       sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the repeat-dropping stream; first copies go to ``sink_dir``."""
    stream = read_listing_stream(spark, source_dir, schema, files_per_batch)
    return start_append(dedup_stream(stream), sink_dir, checkpoint_dir, available_now)


def start_genre_day_counts(spark: SparkSession, source_dir: str, schema: StructType,
                           sink_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the daily genre counts; a day is appended to ``sink_dir`` when its window closes."""
    stream = read_listing_stream(spark, source_dir, schema, files_per_batch)
    return start_append(genre_day_counts(stream), sink_dir, checkpoint_dir, available_now)


def current_genre_day_counts(spark: SparkSession, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """All counts of a stopped counting stream: closed days from its sink, open ones from its state."""
    closed = spark.read.schema("day date, genre string, rows long").parquet(sink_dir)
    state = spark.read.format("statestore").load(checkpoint_dir)
    return closed.unionByName(state.select(
        _utc_day("key.window.start").alias("day"), "key.genre", F.col("value.count").alias("rows")))
