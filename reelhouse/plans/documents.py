"""Movies as JSON documents for a search engine or a web site.

A document holds what the warehouse spreads over a fact, four dimensions and
three bridges. Numbered movie rows still carry their own lists, so putting a
movie back together needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import Warehouse, listings_warehouse, over_warehouse_sql
from reelhouse.session import new_job_dir


def movie_documents(wh: Warehouse) -> DataFrame:
    """One row per movie with its title and the sorted, distinct names of its genres, directors and stars."""
    names = lambda member: F.array_sort(F.array_distinct(F.array_compact(F.coalesce(member, F.array()))))
    return wh.movie_rows.df.select(
        F.col("id").alias("movie_id"), F.col("movies").alias("title"), "rating", "one_line", "votes",
        "start_year", "end_year", *[names(m).alias(f"{m}s") for m in ("genre", "director", "star")])


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row and line to the new folder ``path``; returns them read back.

    A field that is NULL is left out of its document.
    """
    documents.write.mode("errorifexists").json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)


def run_movie_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movies of the stored listings, exported as JSON below the checkpoint folder."""
    return export_documents(movie_documents(listings_warehouse(spark, base_dir)), new_job_dir(spark, "movie_documents"))


def _names_sql(links: str, member: str) -> str:
    return (f"coalesce((SELECT list_sort(list(DISTINCT {member})) FROM {links} WHERE movie_id = m.id), []) "
            f"AS {member}s")


# Reference SQL (DuckDB) over a ``listings`` view.
MOVIE_DOCUMENTS_SQL = over_warehouse_sql(f"""
SELECT m.id AS movie_id, t.name AS title, rating, one_line, votes, start_year, end_year,
       {_names_sql("m2g", "genre")}, {_names_sql("m2d", "director")}, {_names_sql("m2s", "star")}
FROM movie m JOIN title t ON t.id = m.title_id""")
