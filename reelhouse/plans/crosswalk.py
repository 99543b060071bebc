"""Ids of an earlier warehouse mapped to those that a full refresh assigns.

References that other systems store survive the renumbering: dimension rows
match by exact name, movies by title, start year and synopsis, NULL equal to
NULL. New rows are grouped by what they match on first, so a name or movie
that occurs very often meets each old row once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import (MEMBER_COLUMNS, Warehouse, listings_warehouse,
                                       over_warehouse_sql)
from reelhouse.sources.parquet import read_table


def _matched(old: DataFrame, new: DataFrame, on: list[str]) -> DataFrame:
    """(table_name, old_id, matches, new_id) of each old row."""
    found = new.groupBy(*[F.col(c).alias(f"new_{c}") for c in on]).agg(
        F.count("*").alias("matches"), F.min("id").alias("new_id"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in on])
    return old.join(found, same, "left").select(
        "table_name", F.col("old_id").cast("long"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "new_id")


def id_crosswalk(wh: Warehouse, titles: DataFrame, genres: DataFrame, people: DataFrame,
                 movies: DataFrame) -> DataFrame:
    """One row per old row: table_name, old_id, matching new rows and the smallest new id."""
    members = people.where(F.col("role").isin("star", "director"))
    old = (titles.select(F.lit("title").alias("table_name"), F.col("id").alias("old_id"), "name")
           .unionByName(genres.select(F.lit("genre").alias("table_name"), F.col("id").alias("old_id"), "name"))
           .unionByName(members.select(F.col("role").alias("table_name"), F.col("person_id").alias("old_id"),
                                       "name")))
    new = reduce(DataFrame.unionByName, [wh.table(t).select(F.lit(t).alias("table_name"), "id", "name")
                                         for t in ["title", *MEMBER_COLUMNS]])
    old_movies = movies.join(titles.select(F.col("id").alias("title_id"), F.col("name").alias("movies")),
                             "title_id", "left").select(
        F.lit("movie").alias("table_name"), F.col("movie_id").alias("old_id"), "movies", "start_year", "one_line")
    return _matched(old, new, ["table_name", "name"]).unionByName(
        _matched(old_movies, wh.movie_rows.df, ["movies", "start_year", "one_line"]))


def run_warehouse_id_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the stored earlier load mapped to a warehouse rebuilt from the listings."""
    return id_crosswalk(listings_warehouse(spark, base_dir),
                        *[read_table(spark, base_dir, f"known_{t}")
                          for t in ("titles", "genres", "people", "movies")])


# Reference SQL (DuckDB) over views named like the tables.
WAREHOUSE_ID_CROSSWALK_SQL = over_warehouse_sql("""
, old_rows AS (
    SELECT 'title' AS table_name, id AS old_id, name FROM known_titles
    UNION ALL SELECT 'genre', id, name FROM known_genres
    UNION ALL SELECT role, person_id, name FROM known_people WHERE role IN ('star', 'director')),
new_rows AS (
    SELECT 'title' AS table_name, id, name FROM title
    UNION ALL SELECT dimension, id, name FROM dims)
SELECT o.table_name, o.old_id, count(n.id)::BIGINT AS matches, min(n.id) AS new_id
FROM old_rows o LEFT JOIN new_rows n
  ON n.table_name = o.table_name AND n.name IS NOT DISTINCT FROM o.name
GROUP BY o.table_name, o.old_id
UNION ALL
SELECT 'movie', k.movie_id, count(m.id)::BIGINT, min(m.id)
FROM known_movies k LEFT JOIN known_titles kt ON kt.id = k.title_id
LEFT JOIN (SELECT movie.*, title.name FROM movie JOIN title ON title.id = movie.title_id) m
  ON m.name IS NOT DISTINCT FROM kt.name AND m.start_year IS NOT DISTINCT FROM k.start_year
 AND m.one_line IS NOT DISTINCT FROM k.one_line
GROUP BY k.movie_id""")
