"""The cleaning recipe: raw scraped listing rows to typed rows.

Order matters and is part of the result:

1. column names are normalized;
2. NULL shares are measured on the raw rows, repeats included, and columns
   more than 25% NULL are dropped (one eager aggregate);
3. rows with a NULL in a remaining column are dropped, then exact repeats
   collapse (before any trimming, so rows differing only in padding stay
   two rows);
4. each value is parsed in one projection: titles and synopses stripped,
   years, rating and votes parsed, genre, director and cast lists split;
5. every exact ``''`` left in a string column becomes NULL.

A surviving ``runtime`` (or ``gross``) takes part in steps 3 and 4 as raw
text even though the warehouse never stores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import text as T
from reelhouse.operators.columns import blank_as_null, normalize_columns
from reelhouse.operators.profile import drop_sparse_columns
from reelhouse.operators.rows import drop_duplicates, drop_null_rows

# The listing site's CSV export columns, as named in the raw tables.
RAW_LISTING_COLUMNS = ["movies", "year_text", "genre", "rating", "one_line",
                       "stars", "votes", "runtime", "gross"]

# Columns the recipe reads; the year column may be called ``year_text`` or
# ``year`` (the site's own header spelling).
REQUIRED_COLUMNS = ["movies", "genre", "rating", "one_line", "stars", "votes"]
YEAR_COLUMNS = ["year_text", "year"]

MAX_NULL_PCT = 25


def _year_column(columns: list[str]) -> str | None:
    return next((c for c in YEAR_COLUMNS if c in columns), None)


def _check_required(columns: list[str], dropped: list[str]) -> str:
    year = _year_column(columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in columns]
    if year is None:
        missing.append("year_text")
    if missing:
        why = [c for c in missing if c in dropped or (c == "year_text" and "year" in dropped)]
        if why:
            raise ValueError(
                f"column(s) {', '.join(missing)} were dropped for exceeding the NULL limit "
                "but the cleaning recipe needs them")
        raise ValueError(f"input lacks column(s) the cleaning recipe needs: {', '.join(missing)}")
    return year


def parse_listing_values(df: DataFrame, year_column: str = "year_text") -> DataFrame:
    """Step 4 and 5 of the recipe, row by row, in one projection.

    Keeps every other column as raw text, drops the year and credits
    columns and appends start_year, end_year, director and star.
    """
    parsed: dict[str, Column] = {
        "movies": T.strip_text(T.cast_string("movies")),
        "genre": T.genre_list("genre"),
        "rating": T.parse_float("rating"),
        "one_line": T.cast_string(T.strip_text("one_line")),
        "votes": T.parse_int("votes"),
    }
    out = [parsed.get(c, F.col(f"`{c}`")).alias(c)
           for c in df.columns if c not in (year_column, "stars")]
    out += [
        T.start_year(year_column).alias("start_year"),
        T.end_year(year_column).alias("end_year"),
        T.director_list("stars").alias("director"),
        T.cast_list("stars").alias("star"),
    ]
    return blank_as_null(df.select(*out))


def clean_listings(raw: DataFrame, max_null_pct: float = MAX_NULL_PCT) -> DataFrame:
    """Run the whole recipe on raw listing columns (all strings).

    Eager in one place: the NULL profile that decides which columns stay.
    Fails naming the column when the limit removes one the recipe needs.
    """
    named = normalize_columns(raw)
    _check_required(named.columns, [])
    kept, report = drop_sparse_columns(named, max_null_pct)
    dropped = [c for c in named.columns if c not in kept.columns]
    year = _check_required(kept.columns, dropped)
    rows = drop_duplicates(drop_null_rows(kept))
    return parse_listing_values(rows, year)


def cleaned_values(raw: DataFrame) -> DataFrame:
    """Parse every row value by value, keeping all rows and extra columns.

    Used where a job needs each scraped row (with its scrape time) rather
    than the deduplicated warehouse input.
    """
    named = normalize_columns(raw)
    return parse_listing_values(named, _check_required(named.columns, []))


# Reference SQL (DuckDB) for the cleaned rows of a ``listings`` table whose
# only column above the 25% NULL limit is ``gross``. Tests compare
# :func:`clean_listings` with it.
CLEAN_LISTINGS_SQL = r"""
WITH kept AS (
    SELECT DISTINCT movies, year_text, genre, rating, one_line, stars, votes, runtime
    FROM listings
    WHERE movies IS NOT NULL AND year_text IS NOT NULL AND genre IS NOT NULL
      AND rating IS NOT NULL AND one_line IS NOT NULL AND stars IS NOT NULL
      AND votes IS NOT NULL AND runtime IS NOT NULL
), parts AS (
    SELECT *,
        replace(rating, ',', '') AS r_text,
        replace(votes, ',', '') AS v_text,
        regexp_extract(stars, '(?s)Directors*:(.*?)\|', 1) AS d_text,
        trim(replace(regexp_extract(stars, '(?s)Stars*:\n+(.{0,1000})', 1), chr(10), ''), ' ')
            AS s_text
    FROM kept
)
SELECT
    nullif(trim(replace(movies, chr(10), ''), ' '), '') AS movies,
    string_split(trim(replace(genre, chr(10), ''), ' '), ', ') AS genre,
    CASE WHEN regexp_full_match(r_text,
            '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*')
         THEN TRY_CAST(trim(r_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                       AS FLOAT) END AS rating,
    nullif(trim(replace(one_line, chr(10), ''), ' '), '') AS one_line,
    CASE WHEN regexp_full_match(v_text, '[ \t\n\x0B\f\r]*([+-]?)(\d*)(\.\d*)?[ \t\n\x0B\f\r]*')
              AND regexp_matches(v_text, '\d')
         THEN TRY_CAST(regexp_extract(v_text, '^[ \t\n\x0B\f\r]*([+-]?)', 1)
                       || coalesce(nullif(regexp_extract(v_text,
                              '^[ \t\n\x0B\f\r]*[+-]?(\d*)', 1), ''), '0') AS INTEGER)
         END AS votes,
    nullif(runtime, '') AS runtime,
    TRY_CAST(nullif(regexp_extract(year_text, '\((\d{4})', 1), '') AS INTEGER) AS start_year,
    TRY_CAST(nullif(regexp_extract(year_text, '\(\d{4}–(\d{4})\)', 1), '') AS INTEGER)
        AS end_year,
    string_split(nullif(replace(d_text, chr(10), ''), ''), ', ') AS director,
    string_split(nullif(s_text, ''), ', ') AS star
FROM parts
"""


def run_clean_listings(spark, base_dir: str) -> DataFrame:
    """The cleaned, typed listing rows from the stored raw listings."""
    from reelhouse.sources.parquet import raw_listings

    return clean_listings(raw_listings(spark, base_dir))
