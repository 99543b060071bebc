"""Loads that follow each other keep ids and links, and add only what is new."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.history import extend_history, listing_history
from reelhouse.plans.quality import assert_integrity, integrity_violations
from reelhouse.plans.upserts import incremental_load, loaded_tables, upsert_titles
from reelhouse.plans.warehouse import listings_warehouse
from reelhouse.sources.parquet import listings, read_table
from reelhouse.sources.warehouse_tables import WAREHOUSE_SCHEMAS, replace_table


@pytest.mark.parametrize("received", ["2030-01-01", "2024-02-01"])
def test_each_file_is_loaded_once_whenever_it_came(spark, small_dir, received):
    work = tempfile.mkdtemp(prefix="incremental-")
    known = {"title": "known_titles", "person": "known_people", "genre": "known_genres", "movie": "known_movies"}
    previous = {t: read_table(spark, small_dir, k) for t, k in known.items()}
    rows, files = listings(spark, small_dir), read_table(spark, small_dir, "scrape_files")
    incremental_load(rows, files, previous, f"{work}/first")
    first = loaded_tables(spark, f"{work}/first")
    assert {r.added for r in incremental_load(rows, files, first, f"{work}/second").collect()} == {0}
    second = loaded_tables(spark, f"{work}/second")

    # A made-up delivery: one known and one new title, most values missing.
    title = rows.where("movies is not null and trim(movies) != ''").limit(1)
    late = title.unionByName(title.withColumn("movies", F.lit("Entirely New"))).withColumns(
        {c: F.lit(None).cast("string") for c in ("rating", "votes", "runtime", "year_text")}
        | {"source_file": F.lit("late.csv"), "genre": F.lit("Drama")})
    delivery = files.limit(1).withColumns({"path": F.lit("late.csv"), "received_at": F.lit(received).cast("timestamp")})
    added = {r.table_name: r.added for r in incremental_load(
        rows.unionByName(late), files.unionByName(delivery), second, f"{work}/third").collect()}
    third = loaded_tables(spark, f"{work}/third")
    assert added["title"] == 1 and added["movie"] >= 1 and added["movie_to_genre"] >= 1
    keys = {"title": ["id", "name"], "person": ["person_id", "name"], "genre": ["id", "name"],
            "movie": ["movie_id", "title_id"], "movie_to_genre": ["movie_id", "genre_id"]}
    for table, columns in keys.items():
        for old, new in ((first, second), (second, third)) + (((previous, first),) if table in previous else ()):
            assert old[table].select(columns).exceptAll(new[table].select(columns)).count() == 0
    links = third["movie_to_genre"]
    assert links.join(third["movie"], "movie_id", "left_anti").count() == 0
    assert links.join(third["genre"].withColumnRenamed("id", "genre_id"), "genre_id", "left_anti").count() == 0


def test_stored_table_is_replaced_by_its_own_upsert(spark):
    table, work = f"titles_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="stored-")
    known = spark.createDataFrame([(7, "Known")], "id long, name string")
    scraped = spark.createDataFrame([("Known",), ("New",)], "movies string")
    replace_table(upsert_titles(known, scraped), table, os.path.join(work, "1"))
    replace_table(upsert_titles(spark.table(table), scraped), table, os.path.join(work, "2"))
    assert sorted(map(tuple, spark.table(table).collect())) == [(7, "Known", False), (8, "New", False)]
    with pytest.raises(ValueError, match="other columns"):
        replace_table(known, table, os.path.join(work, "3"))
    assert spark.table(table).count() == 2


def test_history_in_two_steps(spark, small_dir):
    rows = listings(spark, small_dir)
    half = rows.agg(F.expr("percentile_approx(scraped_at, 0.5)")).first()[0]
    steps = extend_history(listing_history(rows.where(F.col("scraped_at") < half)),
                           rows.where(F.col("scraped_at") >= half))
    whole = listing_history(rows)
    assert sorted(map(repr, steps.collect())) == sorted(map(repr, whole.collect()))


def test_broken_warehouse_fails_the_check(spark, small_dir):
    wh = listings_warehouse(spark, small_dir)
    tables = {t: wh.table(t) for t in WAREHOUSE_SCHEMAS}
    assert_integrity(integrity_violations(tables))
    dangling = tables["movie_to_star"].withColumn("star_id", F.lit(-1))
    with pytest.raises(ValueError, match="dangling_bridge"):
        assert_integrity(integrity_violations(tables | {"movie_to_star": dangling}))
    repeated = tables["genre"].withColumn("name", F.lit("Drama"))
    with pytest.raises(ValueError, match="repeated_name"):
        assert_integrity(integrity_violations(tables | {"genre": repeated}))
