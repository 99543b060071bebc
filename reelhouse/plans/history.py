"""Listing history: the newest scrape, versioned history and vote growth.

A listing is identified by its stripped title, its year text as scraped and
its stripped synopsis (NULL equal to NULL); rows without a title are
ignored. Each job is a group-by on that identity. Aggregates that pick the
newest row use ``max(struct(scraped_at, votes, rating))``, which Spark
combines map-side, so a listing scraped a million times moves one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.functions.text import parse_float, parse_int, strip_text
from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import listings

IDENTITY = ["title", "year_text", "one_line"]


def scrapes(raw: DataFrame) -> DataFrame:
    """Titled listing rows as (title, year_text, one_line, scraped_at, rating, votes)."""
    title = strip_text("movies")
    return (raw.select(title.alias("title"), "year_text",
                       strip_text("one_line").alias("one_line"), "scraped_at",
                       parse_float("rating").alias("rating"), parse_int("votes").alias("votes"))
            .where(F.col("title").isNotNull() & (F.col("title") != "")))


def latest_listing_snapshot(raw: DataFrame) -> DataFrame:
    """Per listing: number of scrapes and the newest scrape's values.

    Newest means latest scraped_at, then larger votes, then larger rating,
    NULL lowest.
    """
    newest = F.max(F.struct("scraped_at", "votes", "rating")).alias("__n")
    return (scrapes(raw).groupBy(*IDENTITY)
            .agg(F.count(F.lit(1)).alias("scrapes"), newest)
            .select(*IDENTITY, "scrapes", "__n.scraped_at", "__n.rating", "__n.votes"))


def listing_history(raw: DataFrame) -> DataFrame:
    """Versions of each listing's (rating, votes) with their validity period.

    Rows are ordered by scraped_at, votes, rating (NULL lowest); a version
    starts at the first row and wherever (rating, votes) changes. Exact
    repeats of a scrape are collapsed first, which leaves the versions as
    they are and keeps re-delivered files from growing the window.
    """
    return _versions(scrapes(raw))


def extend_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """``history`` with the scrapes of ``raw``, none older than those it was built from.

    The start of a version stands for all its scrapes, which gives the same
    versions as building the history from all rows at once.
    """
    known = history.withColumn("scraped_at", F.col("valid_from"))
    columns = [*IDENTITY, "scraped_at", "rating", "votes"]
    return _versions(known.select(columns).unionByName(scrapes(raw).select(columns)))


def _versions(scraped: DataFrame) -> DataFrame:
    rows = scraped.select(*IDENTITY, "scraped_at", "rating", "votes").distinct()
    order = Window.partitionBy(*IDENTITY).orderBy(
        F.asc_nulls_first("scraped_at"), F.asc_nulls_first("votes"), F.asc_nulls_first("rating"))
    prev_rating = F.lag("rating").over(order)
    prev_votes = F.lag("votes").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(prev_rating.eqNullSafe(F.col("rating"))
                        & prev_votes.eqNullSafe(F.col("votes")))
    starts = rows.withColumn("__start", changed).where("__start")
    version_order = Window.partitionBy(*IDENTITY).orderBy(
        F.asc_nulls_first("scraped_at"), F.asc_nulls_first("votes"), F.asc_nulls_first("rating"))
    return starts.select(
        *IDENTITY,
        F.row_number().over(version_order).cast("int").alias("version"),
        "rating", "votes",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(version_order).alias("valid_to"))


def votes_growth(raw: DataFrame) -> DataFrame:
    """Per listing scraped with votes at two or more times: vote gain and rate."""
    rows = scrapes(raw).where(F.col("votes").isNotNull())
    agg = (rows.groupBy(*IDENTITY)
           .agg(F.min(F.struct("scraped_at", "votes")).alias("__f"),
                F.max(F.struct("scraped_at", "votes")).alias("__l"))
           .where(F.col("__f.scraped_at") < F.col("__l.scraped_at")))
    micros = F.unix_micros(F.col("__l.scraped_at")) - F.unix_micros(F.col("__f.scraped_at"))
    gain = F.col("__l.votes").cast("long") - F.col("__f.votes").cast("long")
    return agg.select(
        *IDENTITY,
        F.col("__f.scraped_at").alias("first_at"), F.col("__l.scraped_at").alias("last_at"),
        F.col("__f.votes").alias("first_votes"), F.col("__l.votes").alias("last_votes"),
        gain.alias("gain"), (gain / (micros / F.lit(86_400_000_000.0))).alias("per_day"))


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history table as Parquet and return it read back."""
    history.write.mode("errorifexists").parquet(path)
    return history.sparkSession.read.parquet(path)


def run_latest_listing_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest scrape of each listing from the stored listings."""
    return latest_listing_snapshot(listings(spark, base_dir))


def run_listing_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned rating and vote history, stored below the checkpoint folder."""
    history = listing_history(listings(spark, base_dir))
    return store_history(history, new_job_dir(spark, "listing_history"))


def run_votes_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote growth between the first and last scrape of each listing."""
    return votes_growth(listings(spark, base_dir))


# Reference SQL (DuckDB) over a ``listings`` view.
def scrapes_sql() -> str:
    from reelhouse.plans.value_parsing import parse_float_sql, parse_int_sql

    return f"""scrapes AS (
    SELECT trim(replace(movies, chr(10), ''), ' ') AS title, year_text,
           trim(replace(one_line, chr(10), ''), ' ') AS one_line, scraped_at,
           {parse_float_sql('rating')} AS rating, {parse_int_sql('votes')} AS votes
    FROM listings
    WHERE movies IS NOT NULL AND trim(replace(movies, chr(10), ''), ' ') <> '')"""


LATEST_LISTING_SNAPSHOT_SQL = f"""
WITH {scrapes_sql()}
SELECT title, year_text, one_line, scrapes, scraped_at, rating, votes FROM (
    SELECT *, count(*) OVER w AS scrapes,
           row_number() OVER (PARTITION BY title, year_text, one_line
               ORDER BY scraped_at DESC NULLS LAST, votes DESC NULLS LAST,
                        rating DESC NULLS LAST) AS rn
    FROM scrapes WINDOW w AS (PARTITION BY title, year_text, one_line))
WHERE rn = 1"""

LISTING_HISTORY_SCD2_SQL = f"""
WITH {scrapes_sql()},
ordered AS (
    SELECT *, lag(rating) OVER w AS pr, lag(votes) OVER w AS pv, row_number() OVER w AS rn
    FROM scrapes
    WINDOW w AS (PARTITION BY title, year_text, one_line
                 ORDER BY scraped_at NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)),
starts AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR pr IS DISTINCT FROM rating OR pv IS DISTINCT FROM votes)
SELECT title, year_text, one_line,
       row_number() OVER w::INTEGER AS version, rating, votes, scraped_at AS valid_from,
       lead(scraped_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY title, year_text, one_line
             ORDER BY scraped_at NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)"""

VOTES_GROWTH_SQL = f"""
WITH {scrapes_sql()},
g AS (
    SELECT title, year_text, one_line, min(scraped_at) AS first_at, max(scraped_at) AS last_at
    FROM scrapes WHERE votes IS NOT NULL GROUP BY ALL HAVING min(scraped_at) < max(scraped_at)),
v AS (
    SELECT g.*,
       (SELECT min(votes) FROM scrapes s WHERE s.title = g.title
            AND s.year_text IS NOT DISTINCT FROM g.year_text
            AND s.one_line IS NOT DISTINCT FROM g.one_line AND s.scraped_at = first_at) AS first_votes,
       (SELECT max(votes) FROM scrapes s WHERE s.title = g.title
            AND s.year_text IS NOT DISTINCT FROM g.year_text
            AND s.one_line IS NOT DISTINCT FROM g.one_line AND s.scraped_at = last_at) AS last_votes
    FROM g)
SELECT title, year_text, one_line, first_at, last_at, first_votes, last_votes,
       (last_votes - first_votes)::BIGINT AS gain,
       (last_votes - first_votes)
           / ((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) AS per_day
FROM v"""
