"""Repair of a warehouse that stored titles, people, genres and movies under several ids.

Rows that say the same are one, and the smallest id stays. Titles merge first;
movies point at the titles that stay before they are compared, so two movies
that differed only in the id of one title merge too. The smallest id of each
group is aggregated before it is joined back, so a name that fills a third of
a table costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import read_table

#: Movies that agree in these columns are one, whenever they were loaded.
MOVIE_VALUES = ["title_id", "rating", "one_line", "votes", "start_year", "end_year"]


def with_kept_id(rows: DataFrame, id_col: str, same: Sequence[str]) -> DataFrame:
    """``rows`` with ``kept_id``, the smallest id of all rows equal in ``same``, NULL equal to NULL."""
    kept = rows.groupBy(*[F.col(c).alias(f"__{c}") for c in same]).agg(F.min(id_col).alias("kept_id"))
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in same])
    return rows.join(kept, equal).select(*rows.columns, "kept_id")


def repair_warehouse(titles: DataFrame, genres: DataFrame, people: DataFrame, movies: DataFrame,
                     path: str) -> DataFrame:
    """Merge rows stored under several ids, and repoint movies to the titles that stay.

    Writes the repaired tables to the new folders ``titles``, ``genres``,
    ``people`` and ``movies`` below ``path``, with their columns as they were.
    People merge within their role. Movies whose title is missing keep their
    ``title_id``. Returns one row per title, genre, star, director and movie:
    table_name, old_id and the id that stays for it, kept_id.
    """
    titles_kept = with_kept_id(titles, "id", ["name"])
    repointed = (movies.join(titles_kept.select(F.col("id").alias("title_id"), F.col("kept_id").alias("__title")),
                             "title_id", "left")
                 .withColumn("title_id", F.coalesce("__title", "title_id")).select(movies.columns))
    marked = {"titles": (titles_kept, "id", F.lit("title")),
              "genres": (with_kept_id(genres, "id", ["name"]), "id", F.lit("genre")),
              "people": (with_kept_id(people, "person_id", ["role", "name"]), "person_id", F.col("role")),
              "movies": (with_kept_id(repointed, "movie_id", MOVIE_VALUES), "movie_id", F.lit("movie"))}
    ids = []
    for table, (rows, id_col, name) in marked.items():
        rows.write.mode("errorifexists").parquet(f"{path}/marked/{table}")
        rows = titles.sparkSession.read.parquet(f"{path}/marked/{table}")
        (rows.where(F.col(id_col) == F.col("kept_id")).drop("kept_id")
         .write.mode("errorifexists").parquet(f"{path}/{table}"))
        ids.append(rows.select(name.alias("table_name"), F.col(id_col).alias("old_id"), "kept_id"))
    return reduce(DataFrame.unionByName, ids).where(
        F.col("table_name").isin("title", "genre", "star", "director", "movie"))


def run_warehouse_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which id stays for each row of the earlier load, whose repaired tables are stored."""
    return repair_warehouse(*[read_table(spark, base_dir, f"known_{t}") for t in ("titles", "genres", "people", "movies")],
                            new_job_dir(spark, "repaired"))


# Reference SQL (DuckDB) over views named like the tables.
WAREHOUSE_REPAIR_SQL = """
WITH titles AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept_id FROM known_titles),
movies AS (
    SELECT m.* REPLACE (coalesce(t.kept_id, m.title_id) AS title_id)
    FROM known_movies m LEFT JOIN titles t ON t.id = m.title_id)
SELECT 'title' AS table_name, id AS old_id, kept_id FROM titles
UNION ALL SELECT 'genre', id, min(id) OVER (PARTITION BY name) FROM known_genres
UNION ALL SELECT role, person_id, min(person_id) OVER (PARTITION BY role, name) FROM known_people
          WHERE role IN ('star', 'director')
UNION ALL SELECT 'movie', movie_id,
       min(movie_id) OVER (PARTITION BY title_id, rating, one_line, votes, start_year, end_year)
FROM movies"""
