"""The film warehouse: four dimensions, one fact and three bridges.

Built from cleaned listing rows (``plans.listings.clean_listings``):

* ``title`` - each distinct cleaned title once, NULL included;
* ``genre``, ``star``, ``director`` - each distinct list element once;
* ``movie`` - one row per cleaned row with a title, pointing at its title;
* ``movie_to_genre``, ``movie_to_star`` - distinct (movie, member) pairs;
* ``movie_to_director`` - one pair per listed director name, repeats kept.

All ids are dense (1..N) and repeatable: dimensions are numbered in code
point order of the name (NULL first) and movies in order of
``FACT_ORDER``; see ``operators.keys``. Spark chooses by
size whether a dimension lookup is a broadcast or a shuffle join; in the
latter, adaptive execution splits a hot name across tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keys import Keyed, assign_dense_ids

# Columns that order movie rows for numbering, most significant first.
FACT_ORDER = ["movies", "start_year", "end_year", "rating", "votes", "one_line",
              "genre", "director", "star"]

# Stored columns of the movie table, in table order.
FACT_COLUMNS = ["id", "title_id", "rating", "one_line", "votes", "start_year", "end_year"]

# List columns that become dimensions, and the table each bridge fills.
MEMBER_COLUMNS = ["genre", "star", "director"]
BRIDGE_TABLES = {"genre": "movie_to_genre", "star": "movie_to_star",
                 "director": "movie_to_director"}


def lookup_ids(rows: DataFrame, key: str, dim: Keyed, id_alias: str) -> DataFrame:
    """Inner-join ``rows`` to a keyed dimension on ``rows[key] = dim.name``.

    Adds ``id_alias`` and drops ``key``; NULL keys match nothing.
    """
    d = dim.df.select(F.col("id").alias(id_alias), F.col("name").alias("__lookup_name"))
    joined = rows.join(d, rows[key] == d["__lookup_name"], "inner")
    return joined.drop("__lookup_name", key)


class Warehouse:
    """Lazily built warehouse tables over one cleaned listing table.

    Each table is numbered the first time it is asked for; numbering
    checkpoints its input once, so later tables reuse frozen ids.
    """

    def __init__(self, clean: DataFrame):
        self.clean = clean

    # -- dimensions -------------------------------------------------------
    @cached_property
    def title(self) -> Keyed:
        names = self.clean.select(F.col("movies").alias("name")).distinct()
        return assign_dense_ids(names, ["name"])

    def dimension(self, member: str) -> Keyed:
        """Dimension of the ``genre``, ``star`` or ``director`` list elements."""
        return {"genre": self.genre, "star": self.star, "director": self.director}[member]

    def _member_dimension(self, member: str) -> Keyed:
        names = self.clean.select(F.explode(member).alias("name")).distinct()
        return assign_dense_ids(names, ["name"])

    @cached_property
    def genre(self) -> Keyed:
        return self._member_dimension("genre")

    @cached_property
    def star(self) -> Keyed:
        return self._member_dimension("star")

    @cached_property
    def director(self) -> Keyed:
        return self._member_dimension("director")

    # -- fact -------------------------------------------------------------
    @cached_property
    def movie_rows(self) -> Keyed:
        """Numbered movie rows with their title and member lists.

        Columns: id, movies, rating, one_line, votes, start_year, end_year,
        genre, director, star.
        """
        titled = self.clean.where(F.col("movies").isNotNull()).select(
            "movies", "rating", "one_line", "votes", "start_year", "end_year",
            "genre", "director", "star")
        return assign_dense_ids(titled, FACT_ORDER)

    @cached_property
    def keyed_movies(self) -> DataFrame:
        """``movie_rows`` with ``title_id`` looked up from the title table."""
        rows = self.movie_rows.df.withColumn("__title", F.col("movies"))
        return lookup_ids(rows, "__title", self.title, "title_id")

    @property
    def movie(self) -> DataFrame:
        """The stored movie fact table."""
        return self.keyed_movies.select(*FACT_COLUMNS)

    # -- bridges ----------------------------------------------------------
    def bridge(self, member: str, distinct: bool | None = None) -> DataFrame:
        """Pairs (movie_id, member_id) linking movies to list members.

        ``distinct`` defaults to True for genre and star and False for
        director, whose bridge keeps a pair once per listing of the name.
        Distinct pairs come from de-duplicating each movie's own list before
        unnesting, so no aggregate is needed: movie ids are unique.
        """
        if distinct is None:
            distinct = member != "director"
        values = F.array_distinct(member) if distinct else F.col(member)
        rows = self.movie_rows.df.select(F.col("id").alias("movie_id"),
                                         F.explode(values).alias("__member"))
        return lookup_ids(rows, "__member", self.dimension(member), "member_id").select("movie_id", "member_id")

    def table(self, name: str) -> DataFrame:
        """A warehouse table by its stored name, with its stored columns."""
        if name == "title":
            return self.title.df.select("id", "name")
        if name in MEMBER_COLUMNS:
            return self.dimension(name).df.select("id", "name")
        if name == "movie":
            return self.movie
        if name == "movie_to_star":
            return self.bridge("star").select(F.col("member_id").alias("star_id"), "movie_id")
        if name == "movie_to_director":
            return self.bridge("director").select(
                F.col("member_id").alias("director_id"), "movie_id")
        if name == "movie_to_genre":
            return self.bridge("genre").select("movie_id", F.col("member_id").alias("genre_id"))
        raise KeyError(name)


def listings_warehouse(spark, base_dir: str) -> Warehouse:
    """The warehouse of the stored listings, which are cleaned once and stored."""
    from reelhouse.plans.listings import clean_listings
    from reelhouse.session import new_job_dir
    from reelhouse.sources.parquet import raw_listings

    path = f"{new_job_dir(spark, 'cleaned')}/listings"
    clean_listings(raw_listings(spark, base_dir)).write.parquet(path)
    return Warehouse(spark.read.parquet(path))


def run_dimension_scalar(spark, base_dir: str) -> DataFrame:
    """The title dimension built from the listings."""
    return listings_warehouse(spark, base_dir).table("title")


def run_dimension_array(spark, base_dir: str) -> DataFrame:
    """The genre, star and director dimensions, tagged by dimension."""
    wh = listings_warehouse(spark, base_dir)
    parts = [wh.dimension(m).df.select(F.lit(m).alias("dimension"), "id", "name")
             for m in MEMBER_COLUMNS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_fact_table(spark, base_dir: str) -> DataFrame:
    """The movie fact table built from the listings."""
    return listings_warehouse(spark, base_dir).movie


def run_bridge_distinct(spark, base_dir: str) -> DataFrame:
    """The movie-to-genre and movie-to-star bridges, tagged by bridge."""
    wh = listings_warehouse(spark, base_dir)
    parts = [wh.bridge(m).select(F.lit(BRIDGE_TABLES[m]).alias("bridge"), "movie_id",
                                 "member_id") for m in ("genre", "star")]
    return parts[0].unionByName(parts[1])


def run_bridge_repeats(spark, base_dir: str) -> DataFrame:
    """The movie-to-director bridge, one row per listed director name."""
    return listings_warehouse(spark, base_dir).table("movie_to_director")


# Reference SQL (DuckDB) for the warehouse tables, over a ``listings`` view.
def _over_clean(body: str) -> str:
    from reelhouse.plans.listings import CLEAN_LISTINGS_SQL

    return f"WITH clean AS ({CLEAN_LISTINGS_SQL}),\n{body}"


_TITLE_CTE = """title AS (
    SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST)::INTEGER AS id, name
    FROM (SELECT DISTINCT movies AS name FROM clean))"""

_DIMS_CTE = """dims AS (
    SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name)::INTEGER AS id, name
    FROM (SELECT DISTINCT 'genre' AS dimension, unnest(genre) AS name FROM clean
          UNION SELECT DISTINCT 'star', unnest(star) FROM clean
          UNION SELECT DISTINCT 'director', unnest(director) FROM clean))"""

_MOVIE_CTE = """movie AS (
    SELECT row_number() OVER (ORDER BY movies NULLS FIRST, start_year NULLS FIRST,
               end_year NULLS FIRST, rating NULLS FIRST, votes NULLS FIRST,
               one_line NULLS FIRST, genre NULLS FIRST, director NULLS FIRST,
               star NULLS FIRST)::INTEGER AS id,
           t.id AS title_id, rating, one_line, votes, start_year, end_year, genre, director, star
    FROM clean c JOIN title t ON c.movies = t.name)"""

DIMENSION_SCALAR_SQL = _over_clean(f"{_TITLE_CTE}\nSELECT id, name FROM title")

DIMENSION_ARRAY_SQL = _over_clean(f"{_DIMS_CTE}\nSELECT dimension, id, name FROM dims")

FACT_TABLE_SQL = _over_clean(
    f"{_TITLE_CTE},\n{_MOVIE_CTE}\n"
    "SELECT id, title_id, rating, one_line, votes, start_year, end_year FROM movie")

BRIDGE_DISTINCT_SQL = _over_clean(f"""{_TITLE_CTE},
{_MOVIE_CTE},
{_DIMS_CTE}
SELECT DISTINCT 'movie_to_genre' AS bridge, m.id AS movie_id, d.id AS member_id
FROM (SELECT id, unnest(genre) AS name FROM movie) m
JOIN dims d ON d.dimension = 'genre' AND d.name = m.name
UNION
SELECT DISTINCT 'movie_to_star', m.id, d.id
FROM (SELECT id, unnest(star) AS name FROM movie) m
JOIN dims d ON d.dimension = 'star' AND d.name = m.name""")

BRIDGE_REPEATS_SQL = _over_clean(f"""{_TITLE_CTE},
{_MOVIE_CTE},
{_DIMS_CTE}
SELECT d.id AS director_id, m.id AS movie_id
FROM (SELECT id, unnest(director) AS name FROM movie) m
JOIN dims d ON d.dimension = 'director' AND d.name = m.name""")

_BRIDGES_CTE = """m2g AS (
    SELECT DISTINCT m.id AS movie_id, d.id AS genre_id, d.name AS genre
    FROM (SELECT id, unnest(genre) AS name FROM movie) m
    JOIN dims d ON d.dimension = 'genre' AND d.name = m.name),
m2s AS (
    SELECT DISTINCT m.id AS movie_id, d.id AS star_id, d.name AS star
    FROM (SELECT id, unnest(star) AS name FROM movie) m
    JOIN dims d ON d.dimension = 'star' AND d.name = m.name),
m2d AS (
    SELECT d.id AS director_id, m.id AS movie_id, d.name AS director
    FROM (SELECT id, unnest(director) AS name FROM movie) m
    JOIN dims d ON d.dimension = 'director' AND d.name = m.name)"""


def over_warehouse_sql(body: str) -> str:
    """DuckDB SQL with the warehouse as CTEs: clean, title, dims, movie,
    m2g (movie_id, genre_id, genre), m2s (movie_id, star_id, star) and
    m2d (director_id, movie_id, director)."""
    return _over_clean(f"{_TITLE_CTE},\n{_MOVIE_CTE},\n{_DIMS_CTE},\n{_BRIDGES_CTE}\n{body}")
