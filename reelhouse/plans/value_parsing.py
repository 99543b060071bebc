"""Jobs that show how each cleaning expression treats every raw value.

Each job takes the distinct values of one raw listing column (NULL
included) and applies one expression from ``functions.text``. The distinct
step is a partially aggregated shuffle, so a value repeated on millions of
rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import text as T
from reelhouse.sources.parquet import listings


def distinct_parsed(df: DataFrame, column: str, outputs: dict[str, Column]) -> DataFrame:
    """Distinct values of ``column`` as ``raw`` beside each parsed output."""
    values = df.select(F.col(column).alias("raw")).distinct()
    return values.select("raw", *[e.alias(n) for n, e in outputs.items()])


def _raw() -> Column:
    return F.col("raw")


def run_parse_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote counts with thousands commas parsed leniently to int."""
    return distinct_parsed(listings(spark, base_dir), "votes", {"votes": T.parse_int(_raw())})


def run_parse_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings parsed to float after deleting commas."""
    return distinct_parsed(listings(spark, base_dir), "rating", {"rating": T.parse_float(_raw())})


def run_strip_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synopses with every LF deleted and outer spaces trimmed."""
    return distinct_parsed(listings(spark, base_dir), "one_line", {"text": T.strip_text(_raw())})


def run_regex_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The amount of a gross figure such as ``$12.34M``; ``''`` if none."""
    return distinct_parsed(listings(spark, base_dir), "gross",
                           {"amount": T.regex_extract(_raw(), r"\$([0-9.]+)M")})


def run_regex_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synopses with each ASCII whitespace run collapsed to one space."""
    return distinct_parsed(listings(spark, base_dir), "one_line",
                           {"text": T.collapse_whitespace(_raw())})


def run_split_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw genre cells split at every ``', '``, pieces untouched."""
    return distinct_parsed(listings(spark, base_dir), "genre", {"parts": T.split_list(_raw())})


def run_year_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year text parsed to a start year and, for ended series, an end year."""
    return distinct_parsed(listings(spark, base_dir), "year_text",
                           {"start_year": T.start_year(_raw()), "end_year": T.end_year(_raw())})


def run_genre_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw genre cells parsed to genre arrays."""
    return distinct_parsed(listings(spark, base_dir), "genre", {"genre": T.genre_list(_raw())})


def run_director_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director arrays extracted from raw credits cells."""
    return distinct_parsed(listings(spark, base_dir), "stars",
                           {"director": T.director_list(_raw())})


def run_cast_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast arrays extracted from raw credits cells."""
    return distinct_parsed(listings(spark, base_dir), "stars", {"star": T.cast_list(_raw())})


def run_cast_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrape times rendered as text, the way ``cast_string`` renders any column."""
    return distinct_parsed(listings(spark, base_dir), "scraped_at",
                           {"text": T.cast_string(_raw())})


# Reference SQL (DuckDB) for the jobs above, over a ``listings`` view.
_WS = r"[ \t\n\x0B\f\r]"

_WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def parse_int_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`functions.text.parse_int`."""
    t = f"replace({expr}, ',', '')"
    return (f"CASE WHEN regexp_full_match({t}, '{_WS}*([+-]?)(\\d*)(\\.\\d*)?{_WS}*') "
            f"AND regexp_matches({t}, '\\d') "
            f"THEN TRY_CAST(regexp_extract({t}, '^{_WS}*([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^{_WS}*[+-]?(\\d*)', 1), ''), '0') AS INTEGER) END")


def parse_float_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`functions.text.parse_float`."""
    t = f"replace({expr}, ',', '')"
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'{_WS}*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?{_WS}*') "
            f"THEN TRY_CAST(trim({t}, {_WS_CHARS}) AS FLOAT) END")


PARSE_INT_SQL = f"""
SELECT raw, {parse_int_sql('raw')} AS votes FROM (SELECT DISTINCT votes AS raw FROM listings)
"""

PARSE_FLOAT_SQL = f"""
SELECT raw, {parse_float_sql('raw')} AS rating FROM (SELECT DISTINCT rating AS raw FROM listings)
"""

STRIP_TEXT_SQL = r"""
SELECT raw, trim(replace(raw, chr(10), ''), ' ') AS text
FROM (SELECT DISTINCT one_line AS raw FROM listings)
"""

REGEX_EXTRACT_SQL = r"""
SELECT raw, regexp_extract(raw, '\$([0-9.]+)M', 1) AS amount
FROM (SELECT DISTINCT gross AS raw FROM listings)
"""

REGEX_REPLACE_SQL = rf"""
SELECT raw, regexp_replace(raw, '{_WS}+', ' ', 'g') AS text
FROM (SELECT DISTINCT one_line AS raw FROM listings)
"""

SPLIT_LIST_SQL = r"""
SELECT raw, string_split(raw, ', ') AS parts FROM (SELECT DISTINCT genre AS raw FROM listings)
"""

YEAR_RANGE_SQL = r"""
SELECT raw,
    TRY_CAST(nullif(regexp_extract(raw, '\((\d{4})', 1), '') AS INTEGER) AS start_year,
    TRY_CAST(nullif(regexp_extract(raw, '\(\d{4}–(\d{4})\)', 1), '') AS INTEGER) AS end_year
FROM (SELECT DISTINCT year_text AS raw FROM listings)
"""

GENRE_LIST_SQL = r"""
SELECT raw, string_split(trim(replace(raw, chr(10), ''), ' '), ', ') AS genre
FROM (SELECT DISTINCT genre AS raw FROM listings)
"""

DIRECTOR_LIST_SQL = r"""
SELECT raw,
    string_split(nullif(replace(regexp_extract(raw, '(?s)Directors*:(.*?)\|', 1), chr(10), ''), ''),
                 ', ') AS director
FROM (SELECT DISTINCT stars AS raw FROM listings)
"""

CAST_LIST_SQL = r"""
SELECT raw,
    string_split(nullif(trim(replace(regexp_extract(raw, '(?s)Stars*:\n+(.{0,1000})', 1),
                                     chr(10), ''), ' '), ''), ', ') AS star
FROM (SELECT DISTINCT stars AS raw FROM listings)
"""
