"""Jobs that apply one table step of the cleaning toolkit to the listings.

They show each operator on real, dirty input: the NULL profile, the
sparse-column filter, incomplete and repeated rows, blanks, unnesting,
surrogate keys and the title lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reelhouse.operators.columns import blank_as_null, explode_list, normalized_names
from reelhouse.operators.keys import assign_dense_ids
from reelhouse.operators.profile import drop_sparse_columns, null_profile
from reelhouse.operators.rows import drop_duplicates, drop_null_rows
from reelhouse.plans.listings import MAX_NULL_PCT, clean_listings
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.parquet import listings, raw_listings

NAME_REPORT_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("raw_name", StringType(), False),
    StructField("name", StringType(), False),
])


def column_name_report(df: DataFrame, strip: bool = True) -> DataFrame:
    """One row per column: position, raw_name and its normalized name.

    Fails naming both columns when two names would collide. Only the schema
    is read; no data is scanned.
    """
    names = normalized_names(df.columns, strip)
    rows = [(i + 1, raw, new) for i, (raw, new) in enumerate(zip(df.columns, names))]
    return df.sparkSession.createDataFrame(rows, NAME_REPORT_SCHEMA)


def run_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share of every listings column, in one scan."""
    return null_profile(listings(spark, base_dir))


def run_drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which listings columns survive the 25% NULL limit (the report)."""
    _, report = drop_sparse_columns(listings(spark, base_dir), MAX_NULL_PCT)
    return report


def run_drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows (without gross) that have a value in every column."""
    return drop_null_rows(listings(spark, base_dir).drop("gross"))


def run_drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct whole listings row once."""
    return drop_duplicates(listings(spark, base_dir))


def run_blank_as_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with every exact ``''`` turned into NULL."""
    return blank_as_null(listings(spark, base_dir))


def run_explode_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows unnested to one row per cast member, beside the title."""
    clean = clean_listings(raw_listings(spark, base_dir))
    return explode_list(clean, "star", keep=["movies"])


def run_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ids for the distinct raw titles, in code point order."""
    names = listings(spark, base_dir).select(F.col("movies").alias("name")).distinct()
    return assign_dense_ids(names, ["name"], id_type="bigint").df


def run_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned row with a title, beside its title id."""
    wh = Warehouse(clean_listings(raw_listings(spark, base_dir)))
    from reelhouse.plans.warehouse import lookup_ids

    rows = wh.clean.select("movies", F.col("movies").alias("__key"))
    return lookup_ids(rows, "__key", wh.title, "title_id")


def run_select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned rows projected to the stored movie columns, in table order."""
    from reelhouse.operators.columns import select_columns

    clean = clean_listings(raw_listings(spark, base_dir))
    return select_columns(clean, ["movies", "rating", "one_line", "votes",
                                  "start_year", "end_year"])


def run_rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listings with the site's column names given their role names."""
    from reelhouse.operators.columns import rename_columns

    return rename_columns(raw_listings(spark, base_dir),
                          {"movies": "title", "year_text": "year", "stars": "credits"})


def run_drop_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listings without the credits column."""
    from reelhouse.operators.columns import drop_column

    return drop_column(raw_listings(spark, base_dir), "stars")


# Reference SQL (DuckDB) for the jobs above, over a ``listings`` view.
LISTING_COLUMNS = ["movies", "year_text", "genre", "rating", "one_line", "stars", "votes",
                   "runtime", "gross", "source_file", "scraped_at"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"(count(*) - count({c}))::BIGINT AS nulls, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count({c})) / count(*) END::DOUBLE "
    f"AS null_pct FROM listings"
    for i, c in enumerate(LISTING_COLUMNS))

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, "
    f"NOT ((count(*) - count({c})) * 100 > {MAX_NULL_PCT} * count(*)) AS kept FROM listings"
    for i, c in enumerate(LISTING_COLUMNS))

DROP_NULL_ROWS_SQL = (
    "SELECT * EXCLUDE (gross) FROM listings WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in LISTING_COLUMNS if c != "gross"))

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM listings"

BLANK_AS_NULL_SQL = "SELECT " + ", ".join(
    c if c == "scraped_at" else f"nullif({c}, '') AS {c}" for c in LISTING_COLUMNS
) + " FROM listings"

SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST)::BIGINT AS id, name
FROM (SELECT DISTINCT movies AS name FROM listings)
"""
