"""Repeated passages against a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelhouse.llm import repeated_text
from reelhouse.llm.repeated_text import find_repeats, kept_bytes

SCHEMA = "doc_id long, text string, repeated_spans string, bucket string, first string"


def plain(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        spans: list[list[int]] = []
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        out.append([tuple(s) for s in spans])
    return out


@pytest.mark.parametrize("length,chunk", [(200, 1 << 19), (40, 1 << 19), (40, 100), (33, 257)])
def test_spans_equal_a_plain_search(spark, monkeypatch, length, chunk):
    """Small chunks cut runs of neighbouring strings, which must change nothing."""
    monkeypatch.setattr(repeated_text, "_CHUNK", chunk)
    rng = random.Random(length + chunk)
    letters = "abcdefgh éß"
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [some(rng.randrange(length // 2, 2 * length)) for _ in range(6)]
    texts = ["".join(rng.choice([some(rng.randrange(length)), rng.choice(passages)]) for _ in range(rng.randrange(6)))
             for _ in range(60)]
    texts += ["x" * (3 * length), "ab" * length, some(length - 20), "", texts[0], texts[1] + "!", passages[0][1:] + passages[1]]
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)]
    rows += [(None, texts[2], "x", "x", "x"), (5, texts[5], "x", "x", "x"), (7, None, "x", "x", "x")]
    found = find_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    want = plain([(r[1] or "").encode() for r in rows], length)
    key = lambda doc_id, text, spans: (doc_id is None, doc_id or 0, text or "", spans)
    assert (sorted(key(r.doc_id, r.text, [tuple(s) for s in r.repeated_spans]) for r in found)
            == sorted(key(r[0], r[1], s) for r, s in zip(rows, want)))


def test_kept_bytes_and_empty_table(spark):
    assert kept_bytes(b"0123456789", [{"start": 0, "end": 2}, {"start": 5, "end": 9}]) == b"2349"
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    short = find_repeats(spark.createDataFrame([(1, "short", "x", "x", "x")] * 2, SCHEMA)).collect()
    assert [r.repeated_spans for r in short] == [[], []]
