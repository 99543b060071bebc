"""Resumable file ingest and the full warehouse refresh."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

import pytest

from reelhouse.plans.ingest import ingest_files, staged_rows
from reelhouse.plans.listings import RAW_LISTING_COLUMNS
from reelhouse.plans.quality import load_valid_listings
from reelhouse.plans.refresh import full_refresh, reset_warehouse
from reelhouse.sources.parquet import listings, read_table
from reelhouse.sources.warehouse_tables import (WAREHOUSE_SCHEMAS, append, create_database,
                                                create_tables, qualified, recreate_tables)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir):
    rows = listings(spark, small_dir)
    files = read_table(spark, small_dir, "scrape_files")
    work = tempfile.mkdtemp(prefix="ingest-")
    staging, progress = os.path.join(work, "rows"), os.path.join(work, "progress")
    first = ingest_files(spark, rows, files, staging, progress, max_batches=2)
    assert first.count() == 2
    done = ingest_files(spark, rows, files, staging, progress)
    assert sorted(r.load_order for r in done.collect()) == list(range(1, done.count() + 1))
    again = ingest_files(spark, rows, files, staging, progress)
    assert again.count() == done.count()
    staged = staged_rows(spark, staging).select(*rows.columns)
    assert _rows(staged) == _rows(rows)


def test_late_delivery_keeps_loaded_rows(spark):
    rows = spark.createDataFrame([(f"m{i}", f) for i, f in enumerate("aabbu")], "movies string, source_file string")
    files = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "path string, received_at int")
    work = tempfile.mkdtemp(prefix="ingest-")
    staging, progress = os.path.join(work, "rows"), os.path.join(work, "progress")
    ingest_files(spark, rows, files, staging, progress)    # u is not listed and comes last
    more = rows.unionByName(spark.createDataFrame([("m9", "c")], rows.schema))
    done = ingest_files(spark, more, files, staging, progress)
    assert {r.path: r.load_order for r in done.collect()} == {"a": 1, "b": 2, "u": 3, "c": 4}
    assert _rows(staged_rows(spark, staging).select(*more.columns)) == _rows(more)


def test_small_files_are_written_together_and_resume(spark, monkeypatch):
    monkeypatch.setattr("reelhouse.plans.ingest.BATCH_ROWS", 4)
    rows = spark.createDataFrame([(f"m{i}", f) for i, f in enumerate("abbcddddddeefg")], "movies string, source_file string")
    files = spark.createDataFrame([(f, i) for i, f in enumerate("gfedcba")], "path string, received_at int")
    work = tempfile.mkdtemp(prefix="ingest-")
    staging, progress = os.path.join(work, "rows"), os.path.join(work, "progress")
    load = lambda **stop: ingest_files(spark, rows, files, staging, progress, files_per_batch=None, **stop)
    assert {r.path: r.rows for r in load(max_batches=1).collect()} == {"g": 1, "f": 1, "e": 2}
    assert {r.path: r.load_order for r in load(max_batches=2).collect()} == {f: i for i, f in enumerate("gfedcba", 1)}
    assert _rows(staged_rows(spark, staging).select(*rows.columns)) == _rows(rows)


def _write_csv(df, path):
    (df.write.option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def test_full_refresh_is_repeatable_and_keeps_tables_on_missing_input(spark, small_dir):
    work = tempfile.mkdtemp(prefix="refresh-")
    csv = os.path.join(work, "export")
    _write_csv(listings(spark, small_dir).select(*RAW_LISTING_COLUMNS).repartition(3), csv)
    db = f"films_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, os.path.join(work, "db"))
    first = {r.table_name: r.row_count for r in full_refresh(spark, csv, db).collect()}
    snapshot = {t: _rows(spark.table(qualified(db, t))) for t in WAREHOUSE_SCHEMAS}
    second = {r.table_name: r.row_count for r in full_refresh(spark, csv, db).collect()}
    assert first == second and first["movie"] > 0
    assert {t: _rows(spark.table(qualified(db, t))) for t in WAREHOUSE_SCHEMAS} == snapshot
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        full_refresh(spark, os.path.join(work, "missing"), db)
    assert {t: _rows(spark.table(qualified(db, t))) for t in WAREHOUSE_SCHEMAS} == snapshot
    # Every bridge id has its dimension or movie row.
    movie_ids = {r.id for r in spark.table(qualified(db, "movie")).collect()}
    stars = {r.id for r in spark.table(qualified(db, "star")).collect()}
    for r in spark.table(qualified(db, "movie_to_star")).collect():
        assert r.movie_id in movie_ids and r.star_id in stars


def test_append_matches_by_name_and_rejects_bad_ids(spark):
    db = f"films_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, tempfile.mkdtemp(prefix="append-"))
    create_tables(spark, db, {"genre": WAREHOUSE_SCHEMAS["genre"]})
    source = spark.createDataFrame([("Drama", 1), ("Noir", 2)], "name string, id bigint")
    append(spark, source, db, "genre")
    append(spark, source, db, "genre")
    assert _rows(spark.table(qualified(db, "genre"))) == Counter({(1, "Drama"): 2, (2, "Noir"): 2})
    for bad in ([("X", None)], [("Y", 2**31)]):
        with pytest.raises(ValueError):
            append(spark, spark.createDataFrame(bad, "name string, id bigint"), db, "genre")
    assert spark.table(qualified(db, "genre")).count() == 4


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_tables_of_another_shape_are_replaced_with_their_files(spark, small_dir):
    db, folder = f"films_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="reset-")
    create_database(spark, db, folder)
    old = spark.createDataFrame([(1, "A", 2.5), (2, None, 0.5)], "id long, label string, extra double")
    for table in ("title", "movie"):
        old.write.partitionBy("label").saveAsTable(qualified(db, table))
    before = _files(folder)
    columns = {(r.table_name, r.column_name): r for r in recreate_tables(spark, db).collect()}
    assert not before & _files(folder)
    assert len(columns) == 21 and columns["movie", "rating"][1:] == (3, "rating", "float", False, 2)
    assert {k for k, r in columns.items() if r.required} == {(t, "id") for t in ("title", "genre", "star", "director")}
    assert spark.table(qualified(db, "title")).dtypes == [("id", "int"), ("name", "string")]

    raw = listings(spark, small_dir).select(*RAW_LISTING_COLUMNS)
    first = {r.table_name: r for r in reset_warehouse(raw, db).collect()}
    snapshot = {t: _rows(spark.table(qualified(db, t))) for t in WAREHOUSE_SCHEMAS}
    loaded = _files(folder)
    again = {r.table_name: r for r in reset_warehouse(raw, db).collect()}
    assert all(r.dropped_rows == 0 for r in first.values()) and not loaded & _files(folder)
    assert all(r.dropped_rows == r.row_count == first[t].row_count for t, r in again.items())
    assert {t: _rows(spark.table(qualified(db, t))) for t in WAREHOUSE_SCHEMAS} == snapshot


def test_tables_stored_elsewhere_are_not_replaced(spark):
    db, folder = f"films_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="reset-")
    create_database(spark, db, os.path.join(folder, "db"))
    spark.range(3).write.option("path", os.path.join(folder, "mine")).saveAsTable(qualified(db, "genre"))
    with pytest.raises(ValueError, match="external"):
        recreate_tables(spark, db)
    assert spark.table(qualified(db, "genre")).count() == 3


def test_only_valid_rows_are_loaded(spark, small_dir):
    work = tempfile.mkdtemp(prefix="valid-")
    db = f"films_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, os.path.join(work, "db"))
    raw = listings(spark, small_dir)
    counts = {r.reason: r.rows for r in load_valid_listings(raw, db, f"{work}/rows").collect()}
    stored = spark.read.parquet(f"{work}/rows/__part=quarantine")
    assert sum(counts.values()) == raw.count() and {"reason", "source_file"} <= set(stored.columns)
    assert {r.reason: r["count"] for r in stored.groupBy("reason").count().collect()} | {"ok": counts["ok"]} == counts
    loaded = spark.table(qualified(db, "movie"))
    passed = spark.read.parquet(f"{work}/rows/__part=passed")
    assert loaded.count() == passed.count() == counts["ok"]
    assert loaded.where("rating is null or votes is null or start_year is null").count() == 0
