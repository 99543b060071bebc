"""Small inputs with hand-written answers for name matching and column steps."""

from __future__ import annotations

from reelhouse.functions.text import cast_string
from reelhouse.operators.columns import rename_columns, select_columns
from reelhouse.operators.keys import Keyed
from reelhouse.plans.quality import title_variants
from reelhouse.plans.upserts import match_people
from reelhouse.plans.warehouse import lookup_ids


def test_title_variants_ignore_case_and_spacing(spark):
    titles = ["The Fall", "the  fall ", "The Fall", "\nTHE FALL", "Alone", " ", None]
    rows = title_variants(spark.createDataFrame([(t,) for t in titles], "movies string")).collect()
    assert [tuple(r) for r in rows] == [("the fall", 3, 4)]


def test_people_match_exactly_first_then_by_folded_name(spark):
    people = spark.createDataFrame([(5, "Ann Li", "star"), (3, "ANN LI", "star"), (9, "Ann Li", "star"),
                                    (1, "Ann Li", "director"), (7, " Bo  Ek", "star")],
                                   "person_id long, name string, role string")
    names = [("star", "Ann Li"), ("star", "ann li"), ("star", "Bo Ek"), ("director", "Bo Ek"), ("star", "")]
    found = match_people(spark.createDataFrame(names, "role string, name string"), people).collect()
    assert {(r.role, r.name): (r.person_id, r.match) for r in found} == {
        ("star", "Ann Li"): (5, "exact"), ("star", "ann li"): (3, "normalized"),
        ("star", "Bo Ek"): (7, "normalized"), ("director", "Bo Ek"): (None, "none"), ("star", ""): (None, "none")}


def test_lookup_drops_rows_without_a_match(spark):
    titles = Keyed(spark.createDataFrame([(1, None), (2, "A")], "id int, name string"), 2)
    rows = spark.createDataFrame([("x", "A"), ("y", None), ("z", "B"), ("w", "A")], "v string, title string")
    found = lookup_ids(rows, "title", titles, "title_id")
    assert found.columns == ["v", "title_id"]
    assert sorted(map(tuple, found.collect())) == [("w", 2), ("x", 2)]


def test_column_steps(spark):
    df = spark.createDataFrame([(1, "x", True)], "a int, `b.c` string, d boolean")
    assert select_columns(df, ["d", "b.c"]).columns == ["d", "b.c"]
    assert rename_columns(df, {"a": "id", "none": "other"}).columns == ["id", "b.c", "d"]
    assert tuple(df.select(cast_string("a"), cast_string("d")).first()) == ("1", "true")
