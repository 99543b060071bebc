"""Merged productions and rating features on small movie lists with written answers."""

from __future__ import annotations

import tempfile

import pytest

from reelhouse.plans.features import movie_features
from reelhouse.plans.productions import folded_title, merge_productions
from reelhouse.plans.warehouse import Warehouse

SCHEMA = ("movies string, genre array<string>, rating float, one_line string, votes int, runtime string, "
          "start_year int, end_year int, director array<string>, star array<string>")


def _warehouse(spark, rows):
    """Rows are (title, year, stars, votes, rating[, directors, genres])."""
    full = [(r[0], (r[6] if len(r) > 6 else ["Drama"]), r[4], f"line {i}", r[3], "90", r[1], None,
             (r[5] if len(r) > 5 else None), r[2]) for i, r in enumerate(rows)]
    return Warehouse(spark.createDataFrame(full, SCHEMA))


def test_chains_of_shared_stars_are_one_production(spark):
    rows = [
        ("Café Noir", 2001, ["Ann", "Bo"], 10, 5.0),
        ("café  NOIR", 2001, ["Bo", "Cy"], 30, 6.0),          # decomposed accent, other spacing and case
        ("Café Noir", 2001, ["Cy"], 30, 7.0),                        # linked to the first through the second
        ("Café Noir", 2001, ["Di"], 99, 9.0),                        # nobody in common
        ("Café Noir", 2002, ["Ann"], None, 8.0),                     # another year
        ("Café Noir", None, ["Ann"], 1, None),                       # no year
        ("Café Noir", 2001, None, 2, None),                          # no stars
        ("Tea", 2001, ["Ann"], None, 4.0), ("Tea", 2001, ["Ann"], None, 5.0), (None, 2001, ["Ann"], 5, 5.0),
    ]
    folder = tempfile.mkdtemp(prefix="productions-") + "/ids"
    found = merge_productions(_warehouse(spark, rows), folder).collect()
    assert sorted(((r.start_year, r.entries, r.stars, r.votes, r.rating) for r in found), key=str) == sorted([
        (2001, 3, 3, 30, 7.0), (2001, 1, 1, 99, 9.0), (2002, 1, 1, None, 8.0), (None, 1, 1, 1, None),
        (2001, 1, 0, 2, None), (2001, 2, 1, None, 5.0)], key=str)
    ids = {r.movie_id: r.production_id for r in spark.read.parquet(folder).collect()}
    assert sorted(ids) == list(range(1, 10)) and set(ids.values()) == {r.production_id for r in found}
    assert all(production <= movie and ids[production] == production for movie, production in ids.items())


def test_folded_title(spark):
    df = spark.createDataFrame([("  Straße  É", ), (None,)], "t string")
    assert [r[0] for r in df.select(folded_title("t")).collect()] == ["strasse é", None]


def test_records_count_earlier_years_only(spark):
    rows = [
        ("A", 2000, ["Ann"], 1, 4.0, ["Dee"]), ("B", 2001, ["Ann", "Ann", "Bo"], 1, 8.0), ("C", 2002, ["Ann", "Bo"], 1, None),
        ("D", 2003, ["Ann", "Cy"], 1, 2.0, ["Dee"]), ("E", None, ["Ann"], 1, 9.0), ("F", 2004, None, None, 3.0, None, None),
    ]
    titles = lambda wh: {r.id: r.movies for r in wh.movie_rows.df.select("id", "movies").collect()}

    def features(rows):
        wh = _warehouse(spark, rows)
        names = titles(wh)
        return {names[r.movie_id]: r for r in movie_features(wh).collect()}

    found = features(rows)
    assert [found[t].star_record for t in "ABCDEF"] == [None, 4.0, pytest.approx((6.0 + 8.0) / 2), 6.0, None, None]
    assert (found["B"].stars, found["D"].director_record, found["F"].genres, found["D"].genre_record) == (2, 4.0, 0, 6.0)
    # Other ratings of the same and later years change no record.
    changed = features([(*r[:4], 1.0 if r[1] is None or r[1] >= 2002 else r[4], *r[5:]) for r in rows])
    for t in "ABC":
        assert changed[t].star_record == found[t].star_record and changed[t].genre_record == found[t].genre_record
