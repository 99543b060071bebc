"""Warehouse repair, monthly snapshots and movie documents on small tables with written answers."""

from __future__ import annotations

import json
import tempfile
from datetime import date, datetime, timezone
from pathlib import Path

from reelhouse.plans.documents import export_documents, movie_documents
from reelhouse.plans.repair import repair_warehouse
from reelhouse.plans.snapshots import monthly_snapshots
from reelhouse.plans.warehouse import Warehouse

MOVIES = "movie_id long, title_id long, rating float, one_line string, votes int, start_year int, end_year int, loaded_at long"


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-") + "/out"


def test_repair_merges_and_repoints(spark):
    titles = spark.createDataFrame([(9, "Tea"), (4, "Tea"), (5, "tea"), (7, None), (8, None)], "id long, name string")
    genres = spark.createDataFrame([(1, "Drama"), (2, "Drama")], "id long, name string")
    people = spark.createDataFrame([(1, "Ann", "star"), (2, "Ann", "director"), (3, "Ann", "star"), (6, "Ann", "writer")],
                                   "person_id long, name string, role string")
    movies = spark.createDataFrame([
        (11, 9, 5.0, None, 3, 2001, None, 1), (10, 4, 5.0, None, 3, 2001, None, 2),     # one after titles 4 and 9 merge
        (12, 5, 5.0, None, 3, 2001, None, 1), (13, 99, 5.0, None, 3, 2001, None, 1)], MOVIES)
    path = _fresh("repair")
    kept = repair_warehouse(titles, genres, people, movies, path)
    assert {(r.table_name, r.old_id): r.kept_id for r in kept.collect()} == {
        ("title", 9): 4, ("title", 4): 4, ("title", 5): 5, ("title", 7): 7, ("title", 8): 7,
        ("genre", 1): 1, ("genre", 2): 1, ("star", 1): 1, ("star", 3): 1, ("director", 2): 2,
        ("movie", 11): 10, ("movie", 10): 10, ("movie", 12): 12, ("movie", 13): 13}
    stored = [spark.read.parquet(f"{path}/{t}") for t in ("titles", "genres", "people", "movies")]
    assert sorted((r.movie_id, r.title_id) for r in stored[3].collect()) == [(10, 4), (12, 5), (13, 99)]
    assert sorted(r.person_id for r in stored[2].collect()) == [1, 2, 6]    # other roles stay as they are
    again = repair_warehouse(*stored, _fresh("repair")).collect()
    assert again and all(r.old_id == r.kept_id for r in again)


def test_months_without_a_scrape_carry_values_forward(spark):
    at = lambda month, day: datetime(2024, month, day, tzinfo=timezone.utc)
    rows = [("A", "10", "5.0", at(1, 31)), ("A", None, "6.0", at(3, 1)), ("A", "30", None, at(3, 2)), ("A", "20", None, at(3, 2)),
            (" A ", "10", "5.0", at(1, 31)), ("B", None, None, at(4, 30)), (" ", "1", "1.0", at(5, 1))]
    raw = spark.createDataFrame([(m, "(2019)", "x", v, r, t) for m, v, r, t in rows],
                                "movies string, year_text string, one_line string, votes string, rating string, scraped_at timestamp")
    found = sorted((r.title, r.month, r.scrapes, r.votes, r.rating) for r in monthly_snapshots(raw).collect())
    assert found == [
        ("A", date(2024, 1, 1), 2, 10, 5.0), ("A", date(2024, 2, 1), 0, 10, 5.0), ("A", date(2024, 3, 1), 3, 30, 6.0),
        ("A", date(2024, 4, 1), 0, 30, 6.0), ("A", date(2024, 5, 1), 0, 30, 6.0),
        ("B", date(2024, 4, 1), 1, None, None), ("B", date(2024, 5, 1), 0, None, None)]
    assert monthly_snapshots(raw.limit(0)).collect() == []


def test_documents_come_back_as_written(spark):
    clean = spark.createDataFrame([
        ("Tea\r\"\\", ["b", "a", "b"], 7.3, None, 5, 2001, None, None, ["É", "Z", "a"]), (None, ["a"], 1.0, "x", 1, 1, 1, ["d"], None)],
        "movies string, genre array<string>, rating float, one_line string, votes int, start_year int, end_year int, "
        "director array<string>, star array<string>")
    documents, path = movie_documents(Warehouse(clean)), _fresh("documents")
    (row,) = export_documents(documents, path).collect()
    assert [row] == documents.collect()
    assert (row.title, row.genres, row.directors, row.stars) == ("Tea\r\"\\", ["a", "b"], [], ["Z", "a", "É"])
    lines = [line for f in Path(path).glob("*.json") for line in f.read_text().splitlines()]
    assert [json.loads(line)["stars"] for line in lines] == [["Z", "a", "É"]]
