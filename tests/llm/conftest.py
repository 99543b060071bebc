"""Documents that every corpus operation must take. All texts are made up for these tests."""

from __future__ import annotations

import pytest

ODD = [
    (1, "A plain line of text with twelve words in it, just for this test.", "en", "web"),
    (2, "A plain line of text with twelve words in it, just for this test.", "en", "web"),
    (3, None, None, None),
    (4, "", "en", None),
    (5, " \t\n ", "en", "books"),
    (6, "word " * 30_000, "en", "books"),
    (7, "ein kürzerer Text über Äpfel\n\nund 😀", "de", "web"),
    (7, "ein kürzerer Text über Äpfel\n\nund 😀", "de", "web"),
    (None, "a text that has no id of its own", None, "web"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Nulls, empty and long texts, repeated rows, and columns named like results."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    names = ["shard", "size", "score", "kept", "n_words", "n_tokens", "block", "hit_items", "component_id"]
    df = spark.createDataFrame(ODD, SCHEMA).repartition(3)
    df.selectExpr("*", *[f"'x' as {n}" for n in names]).write.parquet(path)
    return spark.read.parquet(path)
