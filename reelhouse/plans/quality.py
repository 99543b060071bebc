"""Delivery and data-quality jobs over the raw listings and their files.

* scrape volume per UTC day and listing kinds by year-text shape;
* spelling variants of one title;
* late deliveries and declared-versus-found row counts per file;
* the validation gate that gives every raw row its first failing reason
  and quarantines failing rows;
* the integrity check of a built warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import text as T
from reelhouse.operators.profile import count_nulls, sparse_columns
from reelhouse.plans.listings import MAX_NULL_PCT, RAW_LISTING_COLUMNS
from reelhouse.plans.warehouse import BRIDGE_TABLES, MEMBER_COLUMNS, listings_warehouse
from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import listings, read_table
from reelhouse.sources.warehouse_tables import WAREHOUSE_SCHEMAS, create_database

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _title_or_null(raw_title: str = "movies") -> Column:
    return T.blank_to_null(T.strip_text(raw_title))


def daily_scrape_volume(raw: DataFrame) -> DataFrame:
    """Rows, distinct files and distinct stripped titles per UTC day."""
    return (raw.select(utc_day("scraped_at").alias("day"), "source_file",
                       _title_or_null().alias("__t"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("source_file").alias("files"),
                 F.countDistinct("__t").alias("titles")))


def release_kind(year_text: Column | str) -> Column:
    """'running', 'ended', 'dated' or 'undated' by the shape of the year text."""
    y = F.col(year_text) if isinstance(year_text, str) else year_text
    return (F.when(y.rlike(r"\(\d{4}– \)"), "running")
            .when(y.rlike(r"\(\d{4}–\d{4}\)"), "ended")
            .when(y.rlike(r"\(\d{4}"), "dated")
            .otherwise("undated"))


def release_kind_summary(raw: DataFrame) -> DataFrame:
    """Rows and distinct titles per listing kind."""
    return (raw.select(release_kind("year_text").alias("kind"), _title_or_null().alias("__t"))
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("__t").alias("titles")))


def title_variants(raw: DataFrame) -> DataFrame:
    """Titles spelled several ways (case, padding, spacing) with their counts.

    Raw titles are counted first, so a title on millions of rows is one row
    before the variants are grouped.
    """
    per_raw = (raw.where(F.col("movies").isNotNull()).groupBy("movies")
               .agg(F.count(F.lit(1)).alias("__rows")))
    norm = T.fold_name(F.regexp_replace("movies", "\n", ""))
    return (per_raw.select(norm.alias("norm"), "__rows").where(F.col("norm") != "")
            .groupBy("norm")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("rows"))
            .where(F.col("variants") >= 2))


def late_delivery_report(raw: DataFrame, files: DataFrame, late_hours: float = 24) -> DataFrame:
    """Per delivery with rows: oldest scrape, lag in hours and a late flag."""
    oldest = raw.groupBy(F.col("source_file").alias("path")).agg(
        F.min("scraped_at").alias("oldest"))
    lag = (F.unix_micros("received_at") - F.unix_micros("oldest")) / F.lit(3_600_000_000.0)
    return (files.join(oldest, "path", "inner")
            .select("file_id", "path", "received_at", "oldest", lag.alias("lag_hours"))
            .withColumn("late", F.col("lag_hours") > F.lit(float(late_hours))))


def file_row_reconciliation(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Declared versus found rows for every path seen in either table."""
    declared = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.when(F.count("declared_rows") == F.count(F.lit(1)),
               F.sum(F.col("declared_rows").cast("long"))).alias("declared"))
    found = raw.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("found"))
    joined = declared.join(found, "path", "full_outer")
    deliveries = F.coalesce("deliveries", F.lit(0))
    found_n = F.coalesce("found", F.lit(0))
    verdict = (F.when(deliveries == 0, "unlisted").when(F.col("declared").isNull(), "unknown")
               .when(found_n == F.col("declared"), "match").otherwise("mismatch"))
    return joined.select("path", deliveries.cast("long").alias("deliveries"),
                         F.col("declared").cast("long"), found_n.cast("long").alias("found"),
                         verdict.alias("verdict"))


def validate_listings(raw: DataFrame, max_null_pct: float = MAX_NULL_PCT) -> DataFrame:
    """Every raw row with the first reason it fails cleaning, or 'ok'.

    Reasons, first match wins: ``null_<column>`` for the first kept column
    (raw order) that is NULL; ``duplicate`` for every copy of a kept-column
    row after one; ``blank_title``; ``no_start_year``; ``bad_rating``;
    ``bad_votes``. Columns are kept as the cleaning recipe keeps them (one
    eager NULL profile). Copies are found with a group-by that picks one
    representative row id per distinct row, then an equi-join back, so a row
    delivered a million times never lands in one window partition.
    """
    extra = [c for c in raw.columns if c not in RAW_LISTING_COLUMNS]
    sparse = set(sparse_columns(count_nulls(raw.select(*RAW_LISTING_COLUMNS)), max_null_pct))
    kept = [c for c in RAW_LISTING_COLUMNS if c not in sparse]
    rows = raw.withColumn("__rid", F.monotonically_increasing_id())
    null_reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in kept])
    complete = F.lit(True)
    for c in kept:
        complete = complete & F.col(c).isNotNull()
    keepers = (rows.where(complete).groupBy(*kept).agg(F.min("__rid").alias("__keep"))
               .select(*[F.col(c).alias(f"__k_{c}") for c in kept], "__keep"))
    joined = rows.join(keepers, [F.col(c) == F.col(f"__k_{c}") for c in kept], "left")
    reason = F.coalesce(
        null_reason,
        F.when(F.col("__rid") != F.col("__keep"), F.lit("duplicate")),
        F.when(T.strip_text("movies") == "", F.lit("blank_title")),
        F.when(T.start_year("year_text").isNull(), F.lit("no_start_year")),
        F.when(T.parse_float("rating").isNull(), F.lit("bad_rating")),
        F.when(T.parse_int("votes").isNull(), F.lit("bad_votes")),
        F.lit("ok"))
    return joined.select(*RAW_LISTING_COLUMNS, *extra, reason.alias("reason"))


def quarantine(validated: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all rows to the new folder ``path``, failing ones apart, in one pass.

    Returns the quarantine table (reason, source_file and raw values) and the
    stored 'ok' rows, which a load may take.
    """
    passed = F.when(F.col("reason") == "ok", "passed").otherwise("quarantine")
    validated.withColumn("__part", passed).write.mode("errorifexists").partitionBy("__part").parquet(path)
    read = validated.sparkSession.read.schema(validated.schema.add("__part", "string")).parquet(path)
    return (read.where("__part = 'quarantine'").drop("__part"),
            read.where("__part = 'passed'").drop("__part", "reason"))


def load_valid_listings(raw: DataFrame, database: str, quarantine_dir: str) -> DataFrame:
    """Reload the warehouse in ``database`` from the rows that pass, and quarantine the others.

    Returns how many rows there are for each reason, 'ok' included.
    """
    from reelhouse.plans.refresh import reset_warehouse

    failing, passed = quarantine(validate_listings(raw), quarantine_dir)
    reset_warehouse(passed.select(*RAW_LISTING_COLUMNS), database)
    return failing.select("reason").unionByName(passed.select(F.lit("ok").alias("reason"))).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def integrity_violations(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the five warehouse checks (0 on a correct build).

    null_id, repeated_name, id_gap, dangling_title and dangling_bridge. The
    dimension and fact ids are checked with one aggregate each; dangling
    references with anti joins.
    """
    tables = {t: warehouse[t] for t in ["title", *MEMBER_COLUMNS, "movie"]}
    stats = []
    for name, t in tables.items():
        agg = [F.count(F.lit(1)) - F.count("id"),
               F.coalesce(F.max("id").cast("long") - F.countDistinct("id"), F.lit(0))]
        stats.append(t.agg(*[a.alias(f"a{i}") for i, a in enumerate(agg)])
                     .select(F.lit(name).alias("t"), "a0", "a1"))
    per_table = stats[0]
    for s in stats[1:]:
        per_table = per_table.unionByName(s)
    null_id = per_table.agg(F.sum("a0")).select(F.lit("null_id").alias("check"),
                                                F.col("sum(a0)").alias("violations"))
    id_gap = per_table.agg(F.sum("a1")).select(F.lit("id_gap").alias("check"),
                                               F.col("sum(a1)").alias("violations"))
    repeated = None
    for name in ["title", *MEMBER_COLUMNS]:
        r = (tables[name].groupBy("name").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))
        repeated = r if repeated is None else repeated.unionByName(r)
    repeated_name = repeated.agg(F.sum("v")).select(F.lit("repeated_name").alias("check"),
                                                    F.col("sum(v)").alias("violations"))
    movie = tables["movie"]
    dangling_title = (movie.join(tables["title"], movie["title_id"] == tables["title"]["id"],
                                 "left_anti")
                      .agg(F.count(F.lit(1)).alias("violations"))
                      .select(F.lit("dangling_title").alias("check"), "violations"))
    dangling = None
    for member in MEMBER_COLUMNS:
        b = warehouse[BRIDGE_TABLES[member]].withColumnRenamed(f"{member}_id", "member_id")
        dim = tables[member].select(F.col("id").alias("__d"))
        mv = movie.select(F.col("id").alias("__m"))
        bad = (b.join(mv, b["movie_id"] == mv["__m"], "left")
               .join(dim, b["member_id"] == dim["__d"], "left")
               .where(F.col("__m").isNull() | F.col("__d").isNull())
               .agg(F.count(F.lit(1)).alias("v")))
        dangling = bad if dangling is None else dangling.unionByName(bad)
    dangling_bridge = dangling.agg(F.sum("v")).select(F.lit("dangling_bridge").alias("check"),
                                                      F.col("sum(v)").alias("violations"))
    out = null_id.unionByName(repeated_name).unionByName(id_gap).unionByName(
        dangling_title).unionByName(dangling_bridge)
    return out.select("check", F.col("violations").cast("long"))


def assert_integrity(violations: DataFrame) -> None:
    """Fail the load when any check has violations."""
    bad = [(r["check"], r["violations"]) for r in violations.where("violations > 0").collect()]
    if bad:
        raise ValueError(f"warehouse integrity check failed: {bad}")


def run_daily_scrape_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped rows, files and titles per UTC day."""
    return daily_scrape_volume(listings(spark, base_dir))


def run_release_kind_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, running series, ended series and undated rows."""
    return release_kind_summary(listings(spark, base_dir))


def run_title_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw titles that differ only in case, padding or spacing."""
    return title_variants(listings(spark, base_dir))


def run_late_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each delivered file arrived."""
    return late_delivery_report(listings(spark, base_dir),
                                read_table(spark, base_dir, "scrape_files"))


def run_file_row_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against found rows per delivered file."""
    return file_row_reconciliation(listings(spark, base_dir),
                                   read_table(spark, base_dir, "scrape_files"))


def run_validate_and_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per first failing reason; failing rows are quarantined, the others loaded into a new database."""
    job = new_job_dir(spark, "validated")
    database = "films_" + job[-12:]
    create_database(spark, database, f"{job}/warehouse")
    return load_valid_listings(listings(spark, base_dir), database, f"{job}/rows")


def run_warehouse_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the warehouse built from the listings."""
    wh = listings_warehouse(spark, base_dir)
    return integrity_violations({t: wh.table(t) for t in WAREHOUSE_SCHEMAS})


# Reference SQL (DuckDB) over views named like the tables.
_TITLE_SQL = "nullif(trim(replace(movies, chr(10), ''), ' '), '')"

DAILY_SCRAPE_VOLUME_SQL = f"""
SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS rows,
       count(DISTINCT source_file)::BIGINT AS files, count(DISTINCT {_TITLE_SQL})::BIGINT AS titles
FROM listings GROUP BY 1"""

RELEASE_KIND_SUMMARY_SQL = f"""
SELECT kind, count(*)::BIGINT AS rows, count(DISTINCT t)::BIGINT AS titles FROM (
    SELECT CASE WHEN regexp_matches(year_text, '\\(\\d{{4}}– \\)') THEN 'running'
                WHEN regexp_matches(year_text, '\\(\\d{{4}}–\\d{{4}}\\)') THEN 'ended'
                WHEN regexp_matches(year_text, '\\(\\d{{4}}') THEN 'dated'
                ELSE 'undated' END AS kind, {_TITLE_SQL} AS t
    FROM listings)
GROUP BY kind"""

LATE_DELIVERY_REPORT_SQL = """
SELECT f.file_id, f.path, f.received_at, o.oldest,
       (epoch_us(f.received_at) - epoch_us(o.oldest)) / 3600000000.0 AS lag_hours,
       (epoch_us(f.received_at) - epoch_us(o.oldest)) / 3600000000.0 > 24 AS late
FROM scrape_files f
JOIN (SELECT source_file, min(scraped_at) AS oldest FROM listings GROUP BY 1) o
  ON o.source_file = f.path"""

FILE_ROW_RECONCILIATION_SQL = """
WITH d AS (SELECT path, count(*) AS deliveries,
                  CASE WHEN count(declared_rows) = count(*) THEN sum(declared_rows) END AS declared
           FROM scrape_files GROUP BY path),
     f AS (SELECT source_file AS path, count(*) AS found FROM listings GROUP BY 1)
SELECT coalesce(d.path, f.path) AS path, coalesce(deliveries, 0)::BIGINT AS deliveries,
       declared::BIGINT AS declared, coalesce(found, 0)::BIGINT AS found,
       CASE WHEN coalesce(deliveries, 0) = 0 THEN 'unlisted' WHEN declared IS NULL THEN 'unknown'
            WHEN coalesce(found, 0) = declared THEN 'match' ELSE 'mismatch' END AS verdict
FROM d FULL OUTER JOIN f ON d.path = f.path"""

VALIDATE_AND_QUARANTINE_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY movies, year_text, genre, rating, one_line, stars,
                                              votes, runtime) AS copy
    FROM listings)
SELECT reason, count(*)::BIGINT AS rows FROM (
    SELECT CASE WHEN movies IS NULL THEN 'null_movies' WHEN year_text IS NULL THEN 'null_year_text'
                WHEN genre IS NULL THEN 'null_genre' WHEN rating IS NULL THEN 'null_rating'
                WHEN one_line IS NULL THEN 'null_one_line' WHEN stars IS NULL THEN 'null_stars'
                WHEN votes IS NULL THEN 'null_votes' WHEN runtime IS NULL THEN 'null_runtime'
                WHEN copy > 1 THEN 'duplicate'
                WHEN trim(replace(movies, chr(10), ''), ' ') = '' THEN 'blank_title'
                WHEN regexp_extract(year_text, '\\((\\d{{4}})', 1) = '' THEN 'no_start_year'
                WHEN {{rating_sql}} IS NULL THEN 'bad_rating'
                WHEN {{votes_sql}} IS NULL THEN 'bad_votes'
                ELSE 'ok' END AS reason
    FROM r)
GROUP BY reason"""


def _validate_sql() -> str:
    from reelhouse.plans.value_parsing import parse_float_sql, parse_int_sql

    return VALIDATE_AND_QUARANTINE_SQL.replace("{rating_sql}", parse_float_sql("rating")).replace(
        "{votes_sql}", parse_int_sql("votes"))


VALIDATE_AND_QUARANTINE_SQL = _validate_sql()
