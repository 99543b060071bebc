"""Reports over the film warehouse.

Dimension ids are dense labels of names, and every movie row is its own
movie, so reports keyed by names work straight from the cleaned rows: a
genre's distinct movies are the titled cleaned rows whose (de-duplicated)
genre list holds it. That skips numbering and lookup joins, and each report
is one scan plus one aggregate with map-side partial aggregation, which
keeps a hot genre or star from landing whole on one task. Reports that
print movie ids (top lists) read the numbered warehouse tables.

Pair reports (costars, co-occurring genres, director and star pairs) first
group rows by their whole member list and count them, then unnest each
distinct list into pairs once with that count as a weight, so repeated
scrapes of one long cast never multiply the pair rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_int
from reelhouse.plans.warehouse import Warehouse

def _has_title() -> Column:
    return F.col("movies").isNotNull()


def _titled(clean: DataFrame) -> DataFrame:
    return clean.where(_has_title())


def _per_member(clean: DataFrame, member: str, alias: str) -> DataFrame:
    """Cleaned rows unnested to one row per distinct member of the list."""
    return clean.select(F.explode(F.array_distinct(member)).alias(alias), "*")


def _sum_if(cond: Column, value: Column | None = None) -> Column:
    return F.sum(F.when(cond, value if value is not None else F.lit(1)).otherwise(F.lit(0)))


def movies_per_genre(clean: DataFrame) -> DataFrame:
    """Each genre name with its number of distinct movies (0 if none)."""
    return (_per_member(clean, "genre", "__g")
            .groupBy(F.col("__g").alias("genre"))
            .agg(_sum_if(_has_title()).cast("long").alias("movies")))


def genre_rating_summary(clean: DataFrame) -> DataFrame:
    """Per genre: movies, rated movies, mean rating and total votes."""
    rated = _has_title() & F.col("rating").isNotNull()
    return (_per_member(clean, "genre", "__g")
            .groupBy(F.col("__g").alias("genre"))
            .agg(_sum_if(_has_title()).cast("long").alias("movies"),
                 _sum_if(rated).cast("long").alias("rated"),
                 F.avg(F.when(rated, F.col("rating").cast("double"))).alias("avg_rating"),
                 F.coalesce(F.sum(F.when(_has_title(), F.col("votes").cast("long"))),
                            F.lit(0)).cast("long").alias("total_votes")))


def _filmography(clean: DataFrame, member: str, alias: str, with_votes: bool) -> DataFrame:
    aggs = [
        _sum_if(_has_title()).cast("long").alias("movies"),
        F.min(F.when(_has_title(), F.col("start_year"))).alias("first_year"),
        F.max(F.when(_has_title(), F.col("start_year"))).alias("last_year"),
        F.avg(F.when(_has_title(), F.col("rating").cast("double"))).alias("avg_rating"),
    ]
    if with_votes:
        aggs.append(F.coalesce(F.sum(F.when(_has_title(), F.col("votes").cast("long"))),
                               F.lit(0)).cast("long").alias("total_votes"))
    return (_per_member(clean, member, "__m").groupBy(F.col("__m").alias(alias)).agg(*aggs))


def director_filmography(clean: DataFrame) -> DataFrame:
    """Per director: movies, first and last start year, mean rating."""
    return _filmography(clean, "director", "director", with_votes=False)


def star_filmography(clean: DataFrame) -> DataFrame:
    """Per star: movies, first and last start year, mean rating, total votes."""
    return _filmography(clean, "star", "star", with_votes=True)


def people_in_both_roles(clean: DataFrame) -> DataFrame:
    """Names in both the star and the director dimension, with movie counts."""
    stars = (_per_member(clean, "star", "name").groupBy("name")
             .agg(_sum_if(_has_title()).cast("long").alias("star_movies")))
    directors = (_per_member(clean, "director", "name").groupBy("name")
                 .agg(_sum_if(_has_title()).cast("long").alias("director_movies")))
    return stars.join(directors, "name", "inner").select("name", "star_movies",
                                                         "director_movies")


def _pairs_within(sorted_list: str) -> Column:
    """Every (a, b) with a before b from a sorted, distinct array column."""
    return F.expr(
        f"flatten(transform({sorted_list}, (a, i) -> "
        f"transform(slice({sorted_list}, i + 2, size({sorted_list})), "
        f"b -> named_struct('a', a, 'b', b))))")


def _pair_counts(titled: DataFrame, member: str) -> DataFrame:
    """(a, b, movies) for members listed together on at least one movie."""
    lists = (titled.select(F.array_sort(F.array_distinct(member)).alias("__list"))
             .where(F.size("__list") >= 2)
             .groupBy("__list").agg(F.count(F.lit(1)).alias("__w")))
    pairs = lists.select(F.inline(_pairs_within("__list")), "__w")
    return pairs.groupBy("a", "b").agg(F.sum("__w").cast("long").alias("movies"))


def genre_cooccurrence(clean: DataFrame) -> DataFrame:
    """Pairs of genres given to the same movie, with how many movies."""
    return _pair_counts(_titled(clean), "genre").select(
        F.col("a").alias("genre_a"), F.col("b").alias("genre_b"), "movies")


def costar_pairs(clean: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of stars sharing at least ``min_shared`` movies."""
    return (_pair_counts(_titled(clean), "star").where(F.col("movies") >= min_shared)
            .select(F.col("a").alias("star_a"), F.col("b").alias("star_b"),
                    F.col("movies").alias("shared")))


def star_director_pairs(clean: DataFrame, min_shared: int = 2) -> DataFrame:
    """Director and star pairs who share at least ``min_shared`` movies."""
    lists = (_titled(clean)
             .select(F.array_distinct("director").alias("__d"),
                     F.array_distinct("star").alias("__s"))
             .where((F.size("__d") > 0) & (F.size("__s") > 0))
             .groupBy("__d", "__s").agg(F.count(F.lit(1)).alias("__w")))
    pairs = lists.select(F.explode("__d").alias("director"), "__s", "__w").select(
        "director", F.explode("__s").alias("star"), "__w")
    return (pairs.groupBy("director", "star").agg(F.sum("__w").cast("long").alias("shared"))
            .where(F.col("shared") >= min_shared))


def genre_trend_by_year(clean: DataFrame) -> DataFrame:
    """Movies per (genre, start year); a NULL start year is its own value."""
    return (_per_member(_titled(clean), "genre", "__g")
            .groupBy(F.col("__g").alias("genre"), "start_year")
            .agg(F.count(F.lit(1)).alias("movies")))


def movies_by_start_year(clean: DataFrame) -> DataFrame:
    """Per start year: movies, rated movies, mean rating and total votes."""
    rated = F.col("rating").isNotNull()
    return (_titled(clean).groupBy("start_year")
            .agg(F.count(F.lit(1)).alias("movies"),
                 _sum_if(rated).cast("long").alias("rated"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.coalesce(F.sum(F.col("votes").cast("long")), F.lit(0)).alias("total_votes")))


def runtime_by_genre(clean: DataFrame) -> DataFrame:
    """Running time in minutes per genre over all cleaned rows."""
    minutes = parse_int("runtime")
    return (clean.select(F.explode(F.array_distinct("genre")).alias("genre"),
                         minutes.alias("__min"))
            .groupBy("genre")
            .agg(F.count("__min").alias("rows"),
                 F.avg(F.col("__min").cast("double")).alias("avg_minutes"),
                 F.min("__min").alias("min_minutes"),
                 F.max("__min").alias("max_minutes")))


def series_run_length(clean: DataFrame) -> DataFrame:
    """Ended series: years run and number of movie rows per title and range."""
    return (_titled(clean).where(F.col("end_year").isNotNull())
            .groupBy(F.col("movies").alias("title"), "start_year", "end_year")
            .agg(F.count(F.lit(1)).alias("entries"))
            .select("title", "start_year", "end_year",
                    (F.col("end_year") - F.col("start_year")).alias("run_years"), "entries"))


def shared_titles(clean: DataFrame, min_movies: int = 2) -> DataFrame:
    """Titles held by several movie rows, with their distinct start years."""
    return (_titled(clean).groupBy(F.col("movies").alias("title"))
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.countDistinct("start_year").alias("start_years"))
            .where(F.col("movies") >= min_movies))


def heavy_hitter_stars(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stars linked to the most movies, with their counts.

    Counts are exact (a partially aggregated group-by); the top ``k`` is a
    per-task top-k merged on one task, so only ``k`` rows per task move.
    """
    counts = (_per_member(_titled(clean), "star", "__s").groupBy(F.col("__s").alias("star"))
              .agg(F.count(F.lit(1)).cast("double").alias("movies")))
    return counts.orderBy(F.desc("movies"), F.asc("star")).limit(k)


def approx_distinct_stars_per_genre(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct stars per genre with a mergeable HLL sketch.

    Uses Spark's DataSketches HLL (``hll_sketch_agg``), whose small sets
    are kept as exact coupon lists and large ones as ``2**lg_k`` registers
    (about 0.8% relative error at 14). Sketches merge map-side, so a genre
    holding most movies sends one sketch per task.
    """
    per_genre = _per_member(clean, "genre", "__g").select(
        F.col("__g").alias("genre"), F.when(_has_title(), F.col("star")).alias("__stars"))
    pairs = per_genre.select("genre", F.explode_outer(F.array_distinct("__stars")).alias("star"))
    return pairs.groupBy("genre").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("star", lg_k)), F.lit(0))
        .cast("double").alias("stars"))


def approx_rating_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre with rated movies: count and approximate p50 and p90."""
    rated = _per_member(_titled(clean).where(F.col("rating").isNotNull()), "genre", "__g").select(
        F.col("__g").alias("genre"), "rating")
    q = F.percentile_approx(F.col("rating").cast("double"), [0.5, 0.9], accuracy)
    return (rated.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("rated"), q.alias("__q"))
            .select("genre", "rated", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def top_rated_per_genre(wh: Warehouse, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """Per genre the ``k`` best-rated movies with at least ``min_votes`` votes.

    Ordered by rating, then votes (both descending), then movie id. The
    row-number filter lets Spark keep a per-task top ``k`` before the
    shuffle, so a genre holding most movies still moves only ``k`` rows per
    task.
    """
    from pyspark.sql.window import Window

    eligible = (wh.movie_rows.df
                .where(F.col("rating").isNotNull() & (F.col("votes") >= min_votes))
                .select(F.col("id").alias("movie_id"), F.col("movies").alias("title"),
                        "rating", "votes", F.explode(F.array_distinct("genre")).alias("genre")))
    w = Window.partitionBy("genre").orderBy(F.desc("rating"), F.desc("votes"), F.asc("movie_id"))
    return (eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int"), "movie_id", "title",
                    F.col("rating").cast("double").alias("rating"), "votes"))


def weighted_rating_rank(wh: Warehouse, k: int = 100, m: int = 1000) -> DataFrame:
    """Top ``k`` movies by vote-weighted rating, shrunk toward the mean.

    ``weighted = v/(v+m)*R + m/(v+m)*C`` with ``C`` the mean rating of all
    rated movies with votes; ``C`` is a scalar subquery.
    """
    eligible = wh.movie_rows.df.where(F.col("rating").isNotNull() & F.col("votes").isNotNull())
    mean = eligible.agg(F.avg(F.col("rating").cast("double"))).scalar()
    v = F.col("votes").cast("double")
    r = F.col("rating").cast("double")
    weighted = v / (v + F.lit(m)) * r + F.lit(m) / (v + F.lit(m)) * mean
    top = (eligible.select(F.col("id").alias("movie_id"), F.col("movies").alias("title"),
                           r.alias("rating"), "votes", weighted.alias("weighted"))
           .orderBy(F.desc("weighted"), F.asc("movie_id")).limit(k))
    from pyspark.sql.window import Window

    # Only k rows remain here, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("weighted"), F.asc("movie_id")))
    return top.select(rank.cast("int").alias("rank"), "movie_id", "title", "rating", "votes",
                      "weighted")




def _clean(spark, base_dir: str) -> DataFrame:
    from reelhouse.plans.listings import clean_listings
    from reelhouse.sources.parquet import raw_listings

    return clean_listings(raw_listings(spark, base_dir))


def _warehouse(spark, base_dir: str) -> Warehouse:
    return Warehouse(_clean(spark, base_dir))


def run_movies_per_genre(spark, base_dir: str) -> DataFrame:
    """How many movies each genre has, from the raw listings."""
    return movies_per_genre(_clean(spark, base_dir))


def run_genre_rating_summary(spark, base_dir: str) -> DataFrame:
    """Movies, rated movies, mean rating and votes per genre."""
    return genre_rating_summary(_clean(spark, base_dir))


def run_director_filmography(spark, base_dir: str) -> DataFrame:
    """Each director's movies, active years and mean rating."""
    return director_filmography(_clean(spark, base_dir))


def run_star_filmography(spark, base_dir: str) -> DataFrame:
    """Each star's movies, active years, mean rating and votes."""
    return star_filmography(_clean(spark, base_dir))


def run_people_in_both_roles(spark, base_dir: str) -> DataFrame:
    """Names that both act and direct, with movie counts per role."""
    return people_in_both_roles(_clean(spark, base_dir))


def run_genre_cooccurrence(spark, base_dir: str) -> DataFrame:
    """Pairs of genres given to one movie, with movie counts."""
    return genre_cooccurrence(_clean(spark, base_dir))


def run_costar_pairs(spark, base_dir: str) -> DataFrame:
    """Pairs of stars who share at least two movies."""
    return costar_pairs(_clean(spark, base_dir))


def run_star_director_pairs(spark, base_dir: str) -> DataFrame:
    """Director and star pairs who share at least two movies."""
    return star_director_pairs(_clean(spark, base_dir))


def run_genre_trend_by_year(spark, base_dir: str) -> DataFrame:
    """Movies per genre and start year."""
    return genre_trend_by_year(_clean(spark, base_dir))


def run_movies_by_start_year(spark, base_dir: str) -> DataFrame:
    """Movies, ratings and votes per start year."""
    return movies_by_start_year(_clean(spark, base_dir))


def run_runtime_by_genre(spark, base_dir: str) -> DataFrame:
    """Running time per genre."""
    return runtime_by_genre(_clean(spark, base_dir))


def run_series_run_length(spark, base_dir: str) -> DataFrame:
    """Ended series with their run length and number of movie rows."""
    return series_run_length(_clean(spark, base_dir))


def run_shared_titles(spark, base_dir: str) -> DataFrame:
    """Titles shared by several movie rows."""
    return shared_titles(_clean(spark, base_dir))


def run_heavy_hitter_stars(spark, base_dir: str) -> DataFrame:
    """The twenty stars in the most movies."""
    return heavy_hitter_stars(_clean(spark, base_dir))


def run_approx_distinct_stars_per_genre(spark, base_dir: str) -> DataFrame:
    """Estimated distinct stars per genre."""
    return approx_distinct_stars_per_genre(_clean(spark, base_dir))


def run_approx_rating_quantiles(spark, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per genre."""
    return approx_rating_quantiles(_clean(spark, base_dir))


def run_top_rated_per_genre(spark, base_dir: str) -> DataFrame:
    """Ten best-rated movies per genre among those with 1,000+ votes."""
    return top_rated_per_genre(_warehouse(spark, base_dir))


def run_weighted_rating_rank(spark, base_dir: str) -> DataFrame:
    """Top hundred movies by vote-weighted rating."""
    return weighted_rating_rank(_warehouse(spark, base_dir))


# Reference SQL (DuckDB) for the reports, over a ``listings`` view. These
# read the numbered warehouse tables, not the shortcuts taken above.
def _sql(body: str) -> str:
    from reelhouse.plans.warehouse import over_warehouse_sql

    return over_warehouse_sql(body)


MOVIES_PER_GENRE_SQL = _sql("""
SELECT d.name AS genre, count(DISTINCT b.movie_id)::BIGINT AS movies
FROM dims d LEFT JOIN m2g b ON b.genre_id = d.id
WHERE d.dimension = 'genre' GROUP BY d.name""")

GENRE_RATING_SUMMARY_SQL = _sql("""
SELECT d.name AS genre, count(m.id)::BIGINT AS movies, count(m.rating)::BIGINT AS rated,
       avg(m.rating::DOUBLE) AS avg_rating, coalesce(sum(m.votes), 0)::BIGINT AS total_votes
FROM dims d LEFT JOIN m2g b ON b.genre_id = d.id LEFT JOIN movie m ON m.id = b.movie_id
WHERE d.dimension = 'genre' GROUP BY d.name""")

DIRECTOR_FILMOGRAPHY_SQL = _sql("""
SELECT d.name AS director, count(m.id)::BIGINT AS movies, min(m.start_year) AS first_year,
       max(m.start_year) AS last_year, avg(m.rating::DOUBLE) AS avg_rating
FROM dims d
LEFT JOIN (SELECT DISTINCT director_id, movie_id FROM m2d) b ON b.director_id = d.id
LEFT JOIN movie m ON m.id = b.movie_id
WHERE d.dimension = 'director' GROUP BY d.name""")

STAR_FILMOGRAPHY_SQL = _sql("""
SELECT d.name AS star, count(m.id)::BIGINT AS movies, min(m.start_year) AS first_year,
       max(m.start_year) AS last_year, avg(m.rating::DOUBLE) AS avg_rating,
       coalesce(sum(m.votes), 0)::BIGINT AS total_votes
FROM dims d LEFT JOIN m2s b ON b.star_id = d.id LEFT JOIN movie m ON m.id = b.movie_id
WHERE d.dimension = 'star' GROUP BY d.name""")

PEOPLE_IN_BOTH_ROLES_SQL = _sql("""
SELECT s.name, s.n AS star_movies, d.n AS director_movies
FROM (SELECT d.name, count(DISTINCT b.movie_id)::BIGINT AS n FROM dims d
      LEFT JOIN m2s b ON b.star_id = d.id WHERE d.dimension = 'star' GROUP BY d.name) s
JOIN (SELECT d.name, count(DISTINCT b.movie_id)::BIGINT AS n FROM dims d
      LEFT JOIN m2d b ON b.director_id = d.id WHERE d.dimension = 'director' GROUP BY d.name) d
  ON s.name = d.name""")

GENRE_COOCCURRENCE_SQL = _sql("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.movie_id)::BIGINT AS movies
FROM m2g a JOIN m2g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre""")

COSTAR_PAIRS_SQL = _sql("""
SELECT a.star AS star_a, b.star AS star_b, count(DISTINCT a.movie_id)::BIGINT AS shared
FROM m2s a JOIN m2s b ON a.movie_id = b.movie_id AND a.star < b.star
GROUP BY a.star, b.star HAVING count(DISTINCT a.movie_id) >= 2""")

STAR_DIRECTOR_PAIRS_SQL = _sql("""
SELECT d.director, s.star, count(DISTINCT s.movie_id)::BIGINT AS shared
FROM (SELECT DISTINCT director, movie_id FROM m2d) d JOIN m2s s ON s.movie_id = d.movie_id
GROUP BY d.director, s.star HAVING count(DISTINCT s.movie_id) >= 2""")

GENRE_TREND_BY_YEAR_SQL = _sql("""
SELECT b.genre, m.start_year, count(DISTINCT m.id)::BIGINT AS movies
FROM m2g b JOIN movie m ON m.id = b.movie_id GROUP BY b.genre, m.start_year""")

MOVIES_BY_START_YEAR_SQL = _sql("""
SELECT start_year, count(*)::BIGINT AS movies, count(rating)::BIGINT AS rated,
       avg(rating::DOUBLE) AS avg_rating, coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM movie GROUP BY start_year""")

RUNTIME_BY_GENRE_SQL = _sql(r"""
SELECT genre, count(minutes)::BIGINT AS rows, avg(minutes::DOUBLE) AS avg_minutes,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM (SELECT DISTINCT rid, genre, minutes FROM (
        SELECT row_number() OVER () AS rid, unnest(genre) AS genre,
               CASE WHEN regexp_full_match(replace(runtime, ',', ''),
                         '[ \t\n\x0B\f\r]*[+-]?\d+(\.\d*)?[ \t\n\x0B\f\r]*|[ \t\n\x0B\f\r]*[+-]?\.\d+[ \t\n\x0B\f\r]*')
                    THEN TRY_CAST(regexp_extract(replace(runtime, ',', ''),
                         '^[ \t\n\x0B\f\r]*([+-]?\d*)', 1) AS INTEGER) END AS minutes
        FROM clean))
GROUP BY genre""")

SERIES_RUN_LENGTH_SQL = _sql("""
SELECT t.name AS title, m.start_year, m.end_year, m.end_year - m.start_year AS run_years,
       count(*)::BIGINT AS entries
FROM movie m JOIN title t ON t.id = m.title_id WHERE m.end_year IS NOT NULL
GROUP BY t.name, m.start_year, m.end_year""")

SHARED_TITLES_SQL = _sql("""
SELECT t.name AS title, count(*)::BIGINT AS movies,
       count(DISTINCT m.start_year)::BIGINT AS start_years
FROM movie m JOIN title t ON t.id = m.title_id GROUP BY t.name HAVING count(*) >= 2""")

TOP_RATED_PER_GENRE_SQL = _sql("""
SELECT genre, rank::INTEGER AS rank, movie_id, title, rating, votes FROM (
    SELECT b.genre, m.id AS movie_id, t.name AS title, m.rating::DOUBLE AS rating, m.votes,
           row_number() OVER (PARTITION BY b.genre
                              ORDER BY m.rating DESC, m.votes DESC, m.id) AS rank
    FROM m2g b JOIN movie m ON m.id = b.movie_id JOIN title t ON t.id = m.title_id
    WHERE m.rating IS NOT NULL AND m.votes >= 1000)
WHERE rank <= 10""")

WEIGHTED_RATING_RANK_SQL = _sql("""
, scored AS (
    SELECT m.id AS movie_id, t.name AS title, m.rating::DOUBLE AS rating, m.votes,
           m.votes / (m.votes + 1000.0) * m.rating::DOUBLE
             + 1000.0 / (m.votes + 1000.0) * (SELECT avg(rating::DOUBLE) FROM movie
                                               WHERE rating IS NOT NULL AND votes IS NOT NULL)
             AS weighted
    FROM movie m JOIN title t ON t.id = m.title_id
    WHERE m.rating IS NOT NULL AND m.votes IS NOT NULL)
SELECT rank::INTEGER AS rank, movie_id, title, rating, votes, weighted FROM (
    SELECT *, row_number() OVER (ORDER BY weighted DESC, movie_id) AS rank FROM scored)
WHERE rank <= 100""")
