"""One record per production, out of the movie rows that re-scrapes, episodes and spelling variants left.

Two movie rows belong together if their titles agree after folding case,
spacing and Unicode form, they start in the same year and they share a star,
directly or through others. Instead of comparing movies with each other, each
movie is linked to the keys (folded title, year, star) that it holds; the
first movie with a key stands for it. Rows that agree in title, year and whole
cast are one node from the start, so a series with a tenth of all rows brings
only its distinct casts into the graph.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import fold_name
from reelhouse.operators.graph import connected_components
from reelhouse.plans.warehouse import Warehouse, listings_warehouse, over_warehouse_sql
from reelhouse.session import new_job_dir


def _composed(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def folded_title(name: Column | str) -> Column:
    """Comparison key of a title: composed accents, single spaces, case folded."""
    return fold_name(F.pandas_udf(_composed, "string")(name))


def production_ids(wh: Warehouse) -> DataFrame:
    """(movie_id, production_id): the smallest movie id of each movie's production.

    Movies without a start year, a star or a folded title are productions of
    their own.
    """
    movies = wh.movie_rows.df.select(
        "id", "movies", "start_year", F.array_sort(F.array_distinct(F.coalesce("star", F.array()))).alias("cast"))
    titles = wh.title.df.where("name is not null").select(F.col("name").alias("movies"), folded_title("name").alias("norm"))
    same = (movies.join(titles, "movies").where("norm != '' and start_year is not null and size(cast) > 0")
            .groupBy("norm", "start_year", "cast").agg(F.min("id").cast("long").alias("node"))).checkpoint()
    held = same.select("node", "norm", "start_year", F.explode("cast").alias("star"))
    first = held.groupBy("norm", "start_year", "star").agg(F.min("node").alias("dst"))
    links = (held.join(first, ["norm", "start_year", "star"]).where("node != dst")
             .select(F.col("node").alias("src"), "dst").distinct())
    found = connected_components(same.select("node"), links)
    groups = same.join(found, "node").select("norm", "start_year", "cast", "component")
    keyed = movies.join(titles, "movies", "left").join(groups, ["norm", "start_year", "cast"], "left")
    return keyed.select(F.col("id").alias("movie_id"),
                        F.coalesce(F.col("component").cast("int"), "id").alias("production_id"))


def merge_productions(wh: Warehouse, mapping_dir: str) -> DataFrame:
    """One row per production, with its first title, cast size, votes and rating.

    The id of every movie's production is written to the new folder
    ``mapping_dir``. Votes are the most of any row, and the rating is the
    highest among the rows with those votes.
    """
    production_ids(wh).write.mode("errorifexists").parquet(mapping_dir)
    mapping = wh.clean.sparkSession.read.parquet(mapping_dir)
    rows = mapping.join(wh.movie_rows.df.withColumnRenamed("id", "movie_id"), "movie_id")
    best = F.max(F.struct("votes", "rating"))    # NULL is lowest
    merged = rows.groupBy("production_id").agg(
        F.max("start_year").alias("start_year"), F.count("*").alias("entries"), best.alias("best"))
    stars = (rows.select("production_id", F.explode("star").alias("star")).distinct()
             .groupBy("production_id").agg(F.count("*").alias("stars")))
    title = wh.movie_rows.df.select(F.col("id").alias("production_id"), F.col("movies").alias("title"))
    return merged.join(title, "production_id").join(stars, "production_id", "left").select(
        "production_id", "title", "start_year", "entries", F.coalesce("stars", F.lit(0)).cast("long").alias("stars"),
        "best.votes", "best.rating")


def run_merge_productions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Productions of the stored listings."""
    return merge_productions(listings_warehouse(spark, base_dir), new_job_dir(spark, "production-ids"))


MERGE_PRODUCTIONS_SQL = over_warehouse_sql(r""",
keyed AS (
    SELECT m.id, m.start_year, s.star,
           lower(trim(regexp_replace(nfc_normalize(t.name), '[\s\x{A0}]+', ' ', 'g'), ' ')) AS norm
    FROM movie m JOIN title t ON t.id = m.title_id JOIN m2s s ON s.movie_id = m.id
    WHERE m.start_year IS NOT NULL),
links AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM keyed a JOIN keyed b
    ON a.norm = b.norm AND a.start_year = b.start_year AND a.star = b.star WHERE a.norm <> ''),
production AS (
    WITH RECURSIVE r(id, other) AS (
        SELECT id, id FROM movie UNION SELECT r.id, l.dst FROM r JOIN links l ON l.src = r.other)
    SELECT id, min(other) AS production_id FROM r GROUP BY id),
rows AS (
    SELECT p.production_id, m.*, max(m.votes) OVER (PARTITION BY p.production_id) AS most
    FROM production p JOIN movie m ON m.id = p.id)
SELECT r.production_id, any_value(t.name) AS title, any_value(f.start_year) AS start_year,
       count(*)::BIGINT AS entries,
       (SELECT count(DISTINCT s.star_id) FROM m2s s JOIN production p ON p.id = s.movie_id
        WHERE p.production_id = r.production_id)::BIGINT AS stars,
       max(r.votes) AS votes,
       max(CASE WHEN r.votes IS NOT DISTINCT FROM r.most THEN r.rating END) AS rating
FROM rows r JOIN movie f ON f.id = r.production_id JOIN title t ON t.id = f.title_id
GROUP BY r.production_id""")
