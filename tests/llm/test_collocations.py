"""Phrase counts and collocations against plain counting. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelhouse.llm import collocations
from reelhouse.llm.collocations import rank_collocations

SCHEMA = "doc_id long, lang string, text string, rank string, phrase string, words string, n string"


def plain(rows, longest, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in range(1, longest + 1):
                f[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, c in f.items():
        common = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in common.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i:i + k]] = max(within[p[i:i + k]], a)
        found = []
        for p, a in common.items():
            if 100 * within[p] < 50 * a:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest,group_bytes,slice_bytes", [(3, 8_000_000, 8_000_000), (3, 300, 1_000), (4, 500, 200)])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, group_bytes, slice_bytes):
    """Small groups make the frequent beginnings split; small slices cut texts at marks."""
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    rng = random.Random(7)
    words = ["the", "The", "old", "mill", "über", "a b", "#", "river"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"])
                     for _ in range(rng.randrange(200))) for _ in range(40)]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), ("fr", " .\n"), ("es", "one")]
    rows += [("en", "the same words")] * 50
    docs = spark.createDataFrame([(i, lang, text, "x", "x", "x", "x") for i, (lang, text) in enumerate(rows)], SCHEMA)
    got = rank_collocations(docs, longest, least=5, top=40, group_bytes=group_bytes)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, 5, 40)


def test_no_documents_no_phrases(spark):
    assert rank_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
