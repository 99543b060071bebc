"""Monthly history of all listings: what was known of each at the end of every month.

A month counts the rows scraped in it, whenever their file arrived. Scrapes
are reduced to one row per listing and month before anything is carried
forward, so a listing that is scraped a million times sorts a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.plans.history import IDENTITY, scrapes, scrapes_sql, store_history
from reelhouse.plans.quality import utc_day
from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import listings


def monthly_snapshots(raw: DataFrame) -> DataFrame:
    """One row per listing and UTC month, from its first scrape to the newest of any listing.

    ``votes`` and ``rating`` are each the newest known by the end of the
    month, the largest if several were scraped at one time, and NULL before
    there is any. ``scrapes`` is 0 in months that are only carried forward.
    """
    month = lambda at: F.trunc(utc_day(at), "month")
    last = raw.agg(month(F.max("scraped_at"))).first()[0]
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("scraped_at", c)))
    scraped = (scrapes(raw).groupBy(*IDENTITY, month("scraped_at").alias("__month"))
               .agg(F.count("*").alias("__rows"), newest("votes").alias("__votes"), newest("rating").alias("__rating")))
    months = Window.partitionBy(*IDENTITY).orderBy("__month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("__month").over(months), -1), F.lit(last).cast("date"))
    known = scraped.select(*IDENTITY, "__month", "__rows", until.alias("__until"),
                           F.max("__votes").over(so_far)["votes"].alias("votes"),
                           F.max("__rating").over(so_far)["rating"].alias("rating"))
    return (known.withColumn("month", F.explode(F.expr("sequence(__month, __until, interval 1 month)")))
            .select(*IDENTITY, "month",
                    F.when(F.col("month") == F.col("__month"), F.col("__rows")).otherwise(0).alias("scrapes"),
                    "votes", "rating"))


def run_monthly_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly snapshots of the stored listings, stored below the checkpoint folder."""
    return store_history(monthly_snapshots(listings(spark, base_dir)), new_job_dir(spark, "monthly_snapshots"))


# Reference SQL (DuckDB) over a ``listings`` view.
MONTHLY_SNAPSHOTS_SQL = f"""
WITH {scrapes_sql()},
months AS (
    SELECT title, year_text, one_line, unnest(generate_series(
        date_trunc('month', min(scraped_at)::TIMESTAMP),
        (SELECT date_trunc('month', max(scraped_at)::TIMESTAMP) FROM listings), INTERVAL 1 MONTH))::DATE AS month
    FROM scrapes GROUP BY title, year_text, one_line)
SELECT m.title, m.year_text, m.one_line, m.month,
       count(*) FILTER (date_trunc('month', s.scraped_at::TIMESTAMP) = m.month) AS scrapes,
       arg_max(s.votes, (s.scraped_at, s.votes)) FILTER (s.votes IS NOT NULL) AS votes,
       arg_max(s.rating, (s.scraped_at, s.rating)) FILTER (s.rating IS NOT NULL) AS rating
FROM months m JOIN scrapes s
  ON s.title = m.title AND s.year_text IS NOT DISTINCT FROM m.year_text
 AND s.one_line IS NOT DISTINCT FROM m.one_line AND s.scraped_at::TIMESTAMP < m.month + INTERVAL 1 MONTH
GROUP BY ALL"""
