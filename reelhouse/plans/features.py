"""Features for rating models: what a movie's people and genres had achieved before it.

A record counts earlier years only, so nothing about a movie, or about one of
the same or a later year, leaks into its features. Ratings are summed per
member and year first, and running totals go over those few rows, so a genre
with a third of all movies is no more work than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.plans.warehouse import MEMBER_COLUMNS, Warehouse, listings_warehouse, over_warehouse_sql


def movie_features(wh: Warehouse) -> DataFrame:
    """One row per movie: label, year, votes, member counts and mean records of its members.

    A member's record is the mean rating of its rated movies of earlier years.
    Members without one are left out of the mean; it is NULL if none has one,
    or if the movie has no start year.
    """
    movies = wh.movie_rows.df
    names = lambda member: F.array_distinct(F.coalesce(member, F.array()))
    tagged = lambda member: F.transform(names(member), lambda name: F.struct(
        F.lit(member).alias("kind"), name.alias("name")))
    linked = F.concat(*[tagged(m) for m in MEMBER_COLUMNS])
    members = (movies.where("start_year is not null").select("id", "start_year", "rating", F.explode(linked).alias("m"))
               .select("id", "start_year", "rating", "m.kind", "m.name"))
    yearly = members.groupBy("kind", "name", "start_year").agg(
        F.sum(F.col("rating").cast("double")).alias("total"), F.count("rating").alias("rated"))
    earlier = Window.partitionBy("kind", "name").orderBy("start_year").rowsBetween(Window.unboundedPreceding, -1)
    records = yearly.select("kind", "name", "start_year", F.try_divide(
        F.sum("total").over(earlier), F.sum("rated").over(earlier)).alias("record")).where("record is not null")
    known = members.join(records, ["kind", "name", "start_year"]).groupBy("id").agg(
        *[F.avg(F.when(F.col("kind") == m, F.col("record"))).alias(f"{m}_record") for m in MEMBER_COLUMNS])
    return movies.join(known, "id", "left").select(
        F.col("id").alias("movie_id"), "rating", "start_year", "votes",
        *[F.size(names(m)).cast("long").alias(f"{m}s") for m in ("star", "director", "genre")],
        "star_record", "director_record", "genre_record")


def run_movie_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating-model features of every movie in the stored listings."""
    return movie_features(listings_warehouse(spark, base_dir))


def _movie_features_sql() -> str:
    def record(links: str, member: str) -> str:
        return f"""(SELECT avg(record) FROM (
        SELECT (SELECT avg(e.rating::DOUBLE) FROM (SELECT DISTINCT movie_id FROM {links} WHERE {member}_id = l.{member}_id) o
                JOIN movie e ON e.id = o.movie_id WHERE e.start_year < m.start_year) AS record
        FROM (SELECT DISTINCT {member}_id FROM {links} WHERE movie_id = m.id) l))"""

    count = lambda links, member: f"(SELECT count(DISTINCT {member}_id) FROM {links} WHERE movie_id = m.id)::BIGINT"
    kinds = [("m2s", "star"), ("m2d", "director"), ("m2g", "genre")]
    return over_warehouse_sql(f"""SELECT m.id AS movie_id, m.rating, m.start_year, m.votes,
    {", ".join(f"{count(*k)} AS {k[1]}s" for k in kinds)},
    {", ".join(f"{record(*k)} AS {k[1]}_record" for k in kinds)}
FROM movie m""")


MOVIE_FEATURES_SQL = _movie_features_sql()
