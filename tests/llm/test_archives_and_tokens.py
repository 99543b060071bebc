"""Archive round trips and token counts. Archives and vocabularies are made up for these tests."""
import itertools
import random

import pytest

from reelhouse.llm import archives, token_counts

V1 = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain 13\n1 0 made up\n\n\n"
V2 = b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc 13\n2 0 made up\n\n\n"


def test_both_versions_and_revisits(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    one = V1 + b"http://a.example/a b 1.2.3.4 199912312359 text/html %d\n%ssame\r\n\r\nbody\n" % (len(page) + 12, page)
    two = V2 + (b"http://b.example/ - 20020101000000 text/html 200 - - 0 b.arc %d\n%ssame\r\n\r\nbody\n" % (len(page) + 12, page)
                + b"http://c.example/ - 20020101000000 image/gif 200 - - 0 b.arc 3\n\xff\x00\n\n")
    files = spark.createDataFrame([("one", bytearray(one)), ("two", bytearray(two)), ("none", None)],
                                  "path string, content binary")
    folder = str(tmp_path / "warc")
    archives.write_warc(archives.mark_revisits(archives.read_arc(files), "url"), folder)
    a, b, c = archives.read_warc(spark, folder).orderBy("url").collect()
    assert (a.url, a.date, a.record_type, bytes(a.payload)) == (
        "http://a.example/a b", "1999-12-31T23:59:00Z", "response", b"same\r\n\r\nbody")
    assert (b.record_type, b.refers_to, b.payload, b.payload_bytes) == ("revisit", a.record_id, None, 12)
    assert b.payload_digest == a.payload_digest and b.http == "HTTP/1.0 200 OK\r\nX: 1"
    assert (bytes(c.payload), c.http, c.record_type) == (b"\xff\x00\n", "", "response")


@pytest.mark.parametrize("data", [V1 + b"http://x 1 2 text/html 50\nshort", V1 + b"no header\n",
                                  V1.replace(b"1 0", b"7 0")])
def test_broken_archives_are_errors(data):
    with pytest.raises(ValueError):
        list(archives.arc_records("x", data))


def _counter(pairs, chunk=1 << 16):
    merges = [(a.encode(), b.encode()) for a, b in pairs]
    return token_counts.TokenCounter(token_counts.Vocabulary(merges, ["<end>"]), chunk)


def _merged(word, merges):
    """The definition: apply the merge of highest priority, leftmost first."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while True:
        best = min(((merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges), default=None)
        if best is None:
            return len(parts)
        parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]


@pytest.mark.parametrize("pairs", [
    [("a", "a"), ("a", "b"), ("aa", "ab"), ("b", "c"), ("bc", "a")],
    [("b", "a"), ("a", "b"), ("ab", "ba"), ("c", "ab"), ("ba", "ba"), ("cab", "c")],
])
def test_transducer_follows_the_merges(pairs):
    counter = _counter(pairs)
    merges = [(a.encode(), b.encode()) for a, b in pairs]
    for size in range(1, 8):
        for word in itertools.product(b"abc", repeat=size):
            assert counter.transducer.count(bytes(word)) == _merged(bytes(word), merges)


def test_chunks_change_nothing():
    pairs = [("a", "b"), (" ", "a"), ("\n", "\n"), (" ", " ")]
    whole, rng = _counter(pairs), random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", " ", "\n", "'s", "<end>", "é", "."]) for _ in range(40))
        parts = text.split("<end>")
        expected = len(parts) - 1 + sum(whole._cut_and_count(part) for part in parts)
        assert whole.count(text) == expected
        assert _counter(pairs, chunk=rng.randint(5, 12)).count(text) == expected


def test_tokens_of_odd_rows(odd_docs):
    vocabulary = token_counts.Vocabulary([(b"w", b"o")], [])
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, vocabulary).collect()}
    assert found[3] == found[4] == 0 and found[5] == 4 and found[6] == 4 * 30_000
