"""Streaming jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.profile import count_nulls, sparse_columns
from reelhouse.plans.listings import MAX_NULL_PCT, RAW_LISTING_COLUMNS, clean_listings
from reelhouse.sources.parquet import listings
from reelhouse.streaming import listings as S


def _deliver(spark, table, folder, parts):
    """Write ``table`` in order as ``parts`` files; returns the file count written."""
    rows = table.withColumn("__rid", F.monotonically_increasing_id())
    ids = [r[0] for r in rows.select("__rid").orderBy("__rid").collect()]
    step = -(-len(ids) // parts)
    for i in range(0, len(ids), step):
        lo, hi = ids[i], ids[min(i + step, len(ids)) - 1]
        (rows.where((F.col("__rid") >= lo) & (F.col("__rid") <= hi)).drop("__rid")
         .coalesce(1).write.mode("append").parquet(folder))


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_clean_stream_survives_restart(spark, small_dir):
    table = listings(spark, small_dir)
    work = tempfile.mkdtemp(prefix="clean-stream-")
    source = os.path.join(work, "in")
    first = table.where(F.col("scraped_at") < "2024-06-01")
    second = table.where(F.col("scraped_at") >= "2024-06-01")
    raw = table.select(*RAW_LISTING_COLUMNS)
    sparse = set(sparse_columns(count_nulls(raw), MAX_NULL_PCT))
    kept = [c for c in RAW_LISTING_COLUMNS if c not in sparse]
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    _deliver(spark, first, source, 3)
    S.start_clean_stream(spark, source, table.schema, kept, sink, ck, 1).awaitTermination()
    # A restart with more files delivered picks up only the new ones.
    _deliver(spark, second, source, 3)
    S.start_clean_stream(spark, source, table.schema, kept, sink, ck, 1).awaitTermination()
    S.start_clean_stream(spark, source, table.schema, kept, sink, ck, 1).awaitTermination()
    assert _rows(spark.read.parquet(sink)) == _rows(clean_listings(raw))


def test_dedup_stream_keeps_each_row_once(spark, small_dir):
    table = listings(spark, small_dir)
    work = tempfile.mkdtemp(prefix="dedup-stream-")
    source, sink, ck = (os.path.join(work, p) for p in ("in", "sink", "ck"))
    _deliver(spark, table, source, 4)
    S.start_dedup_stream(spark, source, table.schema, sink, ck, 1).awaitTermination()
    got = _rows(spark.read.parquet(sink))
    assert max(got.values()) == 1
    assert set(got) <= set(_rows(table.distinct()))
    # Only rows over 14 days older than one before them may be missing.
    latest = F.max("scraped_at").over(Window.orderBy(F.monotonically_increasing_id()).rowsBetween(
        Window.unboundedPreceding, -1))
    due = table.withColumn("__latest", latest).where(
        "__latest is null or scraped_at >= __latest - interval 14 days").drop("__latest")
    assert set(_rows(due)) <= set(got)


def test_each_day_is_counted_once(spark):
    """Late rows count until their day is closed; a restart between deliveries changes nothing."""
    deliveries = [
        [("Drama, Noir", "2024-01-01 10:00"), ("Drama, Drama", "2024-01-01 23:59"), (None, "2024-01-01 12:00")],
        [("Drama", "2024-01-10 00:00"), ("Noir", "2024-01-01 01:00")],      # nine days late
        [("Drama", "2024-02-20 00:00")],                                    # closes the days of January
        [("Drama", "2024-01-01 05:00"), ("Noir", "2024-02-19 00:00")],      # the first comes too late
    ]
    work = tempfile.mkdtemp(prefix="genre-days-")
    source, sink, ck = (os.path.join(work, p) for p in ("in", "sink", "ck"))
    closed = []
    for rows in deliveries:
        df = spark.createDataFrame(rows, "genre string, t string").select("genre", F.col("t").cast("timestamp").alias("scraped_at"))
        df.coalesce(1).write.mode("append").parquet(source)
        S.start_genre_day_counts(spark, source, df.schema, sink, ck, 1).awaitTermination()
        closed.append(spark.read.schema("day date, genre string, rows long").parquet(sink).count())
    assert closed == [0, 0, 3, 3]
    found = [(str(r.day), r.genre, r.rows) for r in S.current_genre_day_counts(spark, sink, ck).collect()]
    assert sorted(found) == [("2024-01-01", "Drama", 2), ("2024-01-01", "Noir", 2), ("2024-01-10", "Drama", 1),
                             ("2024-02-19", "Noir", 1), ("2024-02-20", "Drama", 1)]
