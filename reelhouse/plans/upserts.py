"""Merging newly scraped listings into an existing warehouse.

Existing ids never change. New dimension members are the candidates with
no exactly equal stored row (a left anti join); they are numbered after the
largest stored id, in code point order, with the parallel dense numbering
of ``operators.keys``. Movie facts are matched on (title_id, start_year,
one_line), NULL equal to NULL; the newest scrape of each identity updates
the stored rows and unmatched identities are inserted.

The ``run_`` jobs replace the catalog tables ``stored_title``,
``stored_person``, ``stored_genre`` and ``stored_movie`` by the merged rows,
each in one commit, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import fold_name
from reelhouse.operators.keys import assign_dense_ids
from reelhouse.plans.listings import clean_listings, cleaned_values
from reelhouse.session import new_job_dir
from reelhouse.sources.parquet import listings, raw_listings, read_table
from reelhouse.sources.warehouse_tables import replace_table

ROLES = {"star": "star", "director": "director"}


def _max_id(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _append_numbered(existing: DataFrame, new: DataFrame, id_col: str, order: list[str],
                     columns: list[str]) -> DataFrame:
    """``existing`` (is_new false) plus ``new`` numbered after its max id."""
    base = _max_id(existing, id_col)
    keyed = assign_dense_ids(new, order, id_col="__r", id_type="bigint").df
    added = keyed.select((F.col("__r") + F.lit(base)).alias(id_col),
                         *[c for c in columns if c != id_col])
    return (existing.select(*columns).withColumn("is_new", F.lit(False))
            .unionByName(added.select(*columns).withColumn("is_new", F.lit(True))))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a new Parquet folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def title_candidates(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("movies").isNotNull()).select(F.col("movies").alias("name")).distinct()


def upsert_titles(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored titles plus each new cleaned title, numbered after them."""
    known = existing.select("id", "name")
    new = title_candidates(clean).join(known, "name", "left_anti")
    return _append_numbered(known, new, "id", ["name"], ["id", "name"])


def person_candidates(clean: DataFrame) -> DataFrame:
    """Distinct (role, name) pairs from the star and director lists."""
    parts = [clean.select(F.lit(role).alias("role"), F.explode(col).alias("name"))
             for role, col in ROLES.items()]
    return parts[0].unionByName(parts[1]).distinct()


def upsert_people(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored people plus each new (role, name), numbered by role then name."""
    known = existing.select("person_id", "name", "role")
    new = person_candidates(clean).join(known, ["role", "name"], "left_anti")
    return _append_numbered(known, new, "person_id", ["role", "name"],
                            ["person_id", "name", "role"])


def upsert_genres(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored genres plus each new genre name (exact match, '' included)."""
    known = existing.select("id", "name")
    new = (clean.select(F.explode("genre").alias("name")).distinct()
           .join(known, "name", "left_anti"))
    return _append_numbered(known, new, "id", ["name"], ["id", "name"])


def match_people(candidates: DataFrame, people: DataFrame) -> DataFrame:
    """Match (role, name) candidates to stored people.

    'exact' when a stored row of the role has exactly the name (smallest
    id wins), else 'normalized' when one has the same folded name (case,
    whitespace runs and no-break spaces ignored), else 'none'. An empty
    folded name never matches.
    """
    exact = people.groupBy("role", F.col("name").alias("__n")).agg(
        F.min("person_id").alias("__exact"))
    folded = (people.select("role", fold_name("name").alias("__f"), "person_id")
              .where(F.col("__f") != "")
              .groupBy("role", "__f").agg(F.min("person_id").alias("__norm")))
    c = candidates.withColumn("__f", fold_name("name"))
    joined = (c.join(exact, (c["role"] == exact["role"]) & (c["name"] == exact["__n"]), "left")
              .drop(exact["role"]).drop("__n")
              .join(folded, ["role", "__f"], "left"))
    match = (F.when(F.col("__exact").isNotNull(), "exact")
             .when(F.col("__norm").isNotNull(), "normalized").otherwise("none"))
    return joined.select("role", "name", F.coalesce("__exact", "__norm").alias("person_id"),
                         match.alias("match"))


def _identity_eq(left: DataFrame, right: DataFrame) -> Column:
    return (left["title_id"].eqNullSafe(right["__title_id"])
            & left["start_year"].eqNullSafe(right["__start_year"])
            & left["one_line"].eqNullSafe(right["__one_line"]))


def newest_per_movie(source: DataFrame, titles: DataFrame) -> DataFrame:
    """Newest cleaned scrape per (title_id, start_year, one_line).

    ``source`` holds cleaned rows with scraped_at; the title id is the
    smallest stored id with exactly the row's title. Rows without one are
    skipped.
    """
    title_ids = (titles.where(F.col("name").isNotNull()).groupBy("name")
                 .agg(F.min("id").alias("title_id")))
    keyed = source.join(title_ids, source["movies"] == title_ids["name"], "inner")
    newest = F.max(F.struct("scraped_at", "votes", "rating", "end_year")).alias("__w")
    return (keyed.groupBy("title_id", "start_year", "one_line").agg(newest)
            .select(F.col("title_id").alias("__title_id"),
                    F.col("start_year").alias("__start_year"),
                    F.col("one_line").alias("__one_line"),
                    F.col("__w.rating").alias("__rating"), F.col("__w.votes").alias("__votes"),
                    F.col("__w.end_year").alias("__end_year")))


MOVIE_COLUMNS = ["movie_id", "title_id", "rating", "one_line", "votes", "start_year", "end_year"]


def upsert_movies(existing: DataFrame, source: DataFrame, titles: DataFrame) -> DataFrame:
    """Existing movie facts updated by, and extended with, the newest scrapes.

    Output columns: MOVIE_COLUMNS plus action ('inserted', 'updated' when a
    stored value changed, else 'kept').
    """
    known = existing.select(*MOVIE_COLUMNS)
    winners = newest_per_movie(source, titles)
    matched = known.join(winners, _identity_eq(known, winners), "left")
    new_values = {c: F.coalesce(F.col(f"__{c}"), F.col(c)) for c in ("rating", "votes", "end_year")}
    changed = F.lit(False)
    for c, e in new_values.items():
        changed = changed | ~e.eqNullSafe(F.col(c))
    updated = matched.select(
        "movie_id", "title_id", new_values["rating"].alias("rating"), "one_line",
        new_values["votes"].alias("votes"), "start_year", new_values["end_year"].alias("end_year"),
        F.when(changed, "updated").otherwise("kept").alias("action"))
    fresh = winners.join(known, _identity_eq(known, winners), "left_anti")
    base = _max_id(known, "movie_id")
    keyed = assign_dense_ids(fresh, ["__title_id", "__start_year", "__one_line"],
                             id_col="__r", id_type="bigint").df
    inserted = keyed.select(
        (F.col("__r") + F.lit(base)).alias("movie_id"), F.col("__title_id").alias("title_id"),
        F.col("__rating").alias("rating"), F.col("__one_line").alias("one_line"),
        F.col("__votes").alias("votes"), F.col("__start_year").alias("start_year"),
        F.col("__end_year").alias("end_year"), F.lit("inserted").alias("action"))
    return updated.unionByName(inserted)


def run_title_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored titles merged with the scraped ones, written as the new title table."""
    merged = upsert_titles(read_table(spark, base_dir, "known_titles"),
                           clean_listings(raw_listings(spark, base_dir)))
    return replace_table(merged, "stored_title", new_job_dir(spark, "title"))


def run_person_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored people merged with scraped stars and directors."""
    merged = upsert_people(read_table(spark, base_dir, "known_people"),
                           clean_listings(raw_listings(spark, base_dir)))
    return replace_table(merged, "stored_person", new_job_dir(spark, "person"))


def run_genre_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored genres merged with the scraped genre names."""
    merged = upsert_genres(read_table(spark, base_dir, "known_genres"),
                           clean_listings(raw_listings(spark, base_dir)))
    return replace_table(merged, "stored_genre", new_job_dir(spark, "genre"))


def run_person_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped star and director names matched to the stored people."""
    candidates = person_candidates(clean_listings(raw_listings(spark, base_dir)))
    return match_people(candidates, read_table(spark, base_dir, "known_people"))


def run_movie_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored movie facts upserted with each listing's newest scrape."""
    raw = listings(spark, base_dir)
    titles = upsert_titles(read_table(spark, base_dir, "known_titles"),
                           clean_listings(raw.select(*raw_listings(spark, base_dir).columns)))
    titles = store(titles, new_job_dir(spark, "title"))
    source = cleaned_values(raw)
    merged = upsert_movies(read_table(spark, base_dir, "known_movies"), source, titles)
    return replace_table(merged, "stored_movie", new_job_dir(spark, "movie"))


# Reference SQL (DuckDB) over views named like the tables.
def _over_clean(body: str) -> str:
    from reelhouse.plans.listings import CLEAN_LISTINGS_SQL

    return f"WITH clean AS ({CLEAN_LISTINGS_SQL}),\n{body}"


TITLE_DIMENSION_UPSERT_SQL = _over_clean("""
new AS (SELECT DISTINCT movies AS name FROM clean c WHERE movies IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM known_titles k WHERE k.name = c.movies))
SELECT id, name, false AS is_new FROM known_titles
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM known_titles) + row_number() OVER (ORDER BY name),
       name, true FROM new""")

PERSON_DIMENSION_UPSERT_SQL = _over_clean("""
cand AS (SELECT DISTINCT 'star' AS role, unnest(star) AS name FROM clean
         UNION SELECT DISTINCT 'director', unnest(director) FROM clean),
new AS (SELECT * FROM cand c WHERE NOT EXISTS (
            SELECT 1 FROM known_people k WHERE k.role = c.role AND k.name = c.name))
SELECT person_id, name, role, false AS is_new FROM known_people
UNION ALL
SELECT (SELECT coalesce(max(person_id), 0) FROM known_people)
           + row_number() OVER (ORDER BY role, name), name, role, true FROM new""")

GENRE_DIMENSION_UPSERT_SQL = _over_clean("""
new AS (SELECT DISTINCT unnest(genre) AS name FROM clean),
fresh AS (SELECT name FROM new n WHERE NOT EXISTS (SELECT 1 FROM known_genres k WHERE k.name = n.name))
SELECT id, name, false AS is_new FROM known_genres
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM known_genres) + row_number() OVER (ORDER BY name),
       name, true FROM fresh""")


def _movie_fact_upsert_sql() -> str:
    from reelhouse.plans.value_parsing import parse_float_sql, parse_int_sql

    return _over_clean(f"""
titles AS (
    SELECT id, name, false AS is_new FROM known_titles
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM known_titles) + row_number() OVER (ORDER BY name),
           name, true
    FROM (SELECT DISTINCT movies AS name FROM clean c WHERE movies IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM known_titles k WHERE k.name = c.movies))),
tid AS (SELECT name, min(id) AS title_id FROM titles WHERE name IS NOT NULL GROUP BY name),
src AS (
    SELECT t.title_id,
           TRY_CAST(nullif(regexp_extract(year_text, '\\((\\d{{4}})', 1), '') AS INTEGER) AS start_year,
           nullif(trim(replace(one_line, chr(10), ''), ' '), '') AS one_line,
           {parse_float_sql('rating')} AS rating, {parse_int_sql('votes')} AS votes,
           TRY_CAST(nullif(regexp_extract(year_text, '\\(\\d{{4}}–(\\d{{4}})\\)', 1), '') AS INTEGER)
               AS end_year, scraped_at
    FROM listings l JOIN tid t ON t.name = nullif(trim(replace(l.movies, chr(10), ''), ' '), '')),
win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY title_id, start_year, one_line
            ORDER BY scraped_at DESC NULLS LAST, votes DESC NULLS LAST, rating DESC NULLS LAST,
                     end_year DESC NULLS LAST) AS rn FROM src) WHERE rn = 1),
upd AS (
    SELECT k.movie_id, k.title_id, coalesce(w.rating, k.rating) AS rating, k.one_line,
           coalesce(w.votes, k.votes) AS votes, k.start_year,
           coalesce(w.end_year, k.end_year) AS end_year,
           CASE WHEN coalesce(w.rating, k.rating) IS DISTINCT FROM k.rating
                  OR coalesce(w.votes, k.votes) IS DISTINCT FROM k.votes
                  OR coalesce(w.end_year, k.end_year) IS DISTINCT FROM k.end_year
                THEN 'updated' ELSE 'kept' END AS action
    FROM known_movies k LEFT JOIN win w ON w.title_id IS NOT DISTINCT FROM k.title_id
        AND w.start_year IS NOT DISTINCT FROM k.start_year
        AND w.one_line IS NOT DISTINCT FROM k.one_line),
ins AS (
    SELECT * FROM win w WHERE NOT EXISTS (
        SELECT 1 FROM known_movies k WHERE w.title_id IS NOT DISTINCT FROM k.title_id
            AND w.start_year IS NOT DISTINCT FROM k.start_year
            AND w.one_line IS NOT DISTINCT FROM k.one_line))
SELECT * FROM upd
UNION ALL
SELECT (SELECT coalesce(max(movie_id), 0) FROM known_movies)
           + row_number() OVER (ORDER BY title_id NULLS FIRST, start_year NULLS FIRST,
                                one_line NULLS FIRST),
       title_id, rating, one_line, votes, start_year, end_year, 'inserted' FROM ins""")


MOVIE_FACT_UPSERT_SQL = _movie_fact_upsert_sql()


def new_files(files: DataFrame, previous: dict[str, DataFrame]) -> DataFrame:
    """Deliveries that no load has taken yet, by the log of loaded paths.

    The tables of a warehouse without such a log tell by their newest
    ``loaded_at`` which files came before it.
    """
    if "loads" in previous:
        return files.join(previous["loads"].select("path"), "path", "left_anti")
    marks = [previous[t].agg(F.max(F.unix_micros("loaded_at"))).first()[0] for t in ("title", "movie")]
    since = max((m for m in marks if m is not None), default=None)
    return files if since is None else files.where(F.unix_micros("received_at") > since)


def _movie_members(source: DataFrame, movies: DataFrame, titles: DataFrame) -> DataFrame:
    """The movie of each scraped row of ``source``, with the row's member lists."""
    title_ids = (titles.where(F.col("name").isNotNull()).groupBy("name")
                 .agg(F.min("id").alias("title_id")))
    keyed = source.join(title_ids, source["movies"] == title_ids["name"], "inner")
    m = movies.select(F.col("movie_id"), F.col("title_id").alias("__title_id"),
                      F.col("start_year").alias("__start_year"),
                      F.col("one_line").alias("__one_line"))
    return keyed.join(m, _identity_eq(keyed, m), "inner").select("movie_id", "genre", "star", "director").distinct()


def _bridge(members: DataFrame, member: str, dim: DataFrame, dim_id: str, out_id: str) -> DataFrame:
    """Distinct (movie_id, member id) pairs of the movies' member lists."""
    names = dim.groupBy(F.col("name").alias("__name")).agg(F.min(dim_id).alias(out_id))
    listed = members.select("movie_id", F.explode(F.array_distinct(member)).alias("__name"))
    return listed.join(names, "__name", "inner").select("movie_id", out_id).distinct()


#: Bridge tables of the incremental load: list column, dimension, its id and role, and the id stored.
_BRIDGES = {
    "movie_to_genre": ("genre", "genre", "id", None, "genre_id"),
    "movie_to_star": ("star", "person", "person_id", "star", "star_id"),
    "movie_to_director": ("director", "person", "person_id", "director", "director_id"),
}


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that :func:`incremental_load` wrote to ``folder``, for the next load."""
    return {t: spark.read.parquet(f"{folder}/{t}")
            for t in ("title", "person", "genre", "movie", *_BRIDGES, "loads")}


def incremental_load(rows: DataFrame, files: DataFrame, previous: dict[str, DataFrame],
                     target_dir: str) -> DataFrame:
    """Load the listing rows of files that no earlier load has taken, however late they were logged.

    ``previous`` holds the tables title, person, genre and movie, and those
    that :func:`loaded_tables` reads where an earlier load wrote them. Every
    row of a new file counts, whatever it lacks, for movies and members alike.
    Existing ids and links stay. All tables are written below the new folder
    ``target_dir``; returned are each table's rows and how many were added.
    """
    paths = new_files(files, previous).select(F.col("path").alias("source_file")).distinct()
    source = store(cleaned_values(rows.join(paths, "source_file", "left_semi")), f"{target_dir}/rows")
    new = {"title": store(upsert_titles(previous["title"], source), f"{target_dir}/title"),
           "person": store(upsert_people(previous["person"], source), f"{target_dir}/person"),
           "genre": store(upsert_genres(previous["genre"], source), f"{target_dir}/genre")}
    new["movie"] = store(upsert_movies(previous["movie"], source, new["title"]), f"{target_dir}/movie")
    members = store(_movie_members(source, new["movie"], new["title"]), f"{target_dir}/members")
    for name, (member, dimension, key, role, out_id) in _BRIDGES.items():
        dim = new[dimension] if role is None else new[dimension].where(F.col("role") == role)
        links = _bridge(members, member, dim, key, out_id)
        if name in previous:
            links = links.unionByName(previous[name]).distinct()
        new[name] = store(links, f"{target_dir}/{name}")
    loaded = files.select("path")
    if "loads" in previous:
        loaded = loaded.unionByName(previous["loads"])
    store(loaded.distinct(), f"{target_dir}/loads")
    counts = []
    for name, table in new.items():
        total = table.count()
        counts.append((name, total, total - (previous[name].count() if name in previous else 0)))
    return rows.sparkSession.createDataFrame(counts, "table_name string, rows long, added long")


def run_incremental_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load newly received listing files into a new version of the stored warehouse."""
    stored = {"title": "known_titles", "person": "known_people", "genre": "known_genres",
              "movie": "known_movies"}
    return incremental_load(listings(spark, base_dir), read_table(spark, base_dir, "scrape_files"),
                            {t: read_table(spark, base_dir, known) for t, known in stored.items()},
                            new_job_dir(spark, "incremental"))
