"""Token counts of a byte-level BPE tokenizer, without running its merges on each text.

The merges are compiled to a deterministic transducer that reads a word byte
by byte. Each transition carries how many tokens the byte adds to the
encoding so far (it may be less than none, when a longer token replaces
several). States are made when a text first reaches them, and dropped
together when there are too many.

Long texts are read in chunks. What a chunk does to the count depends on what
comes before it only through its first word, so its state map is kept as the
unfinished words at both ends and the tokens between them. Maps of
neighbouring chunks compose, in any grouping, to the map of both.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import add_columns, documents

#: Code points that are read as one chunk.
CHUNK = 1 << 16
#: States and words that a task remembers, about 150 MB.
STATES = 150_000
WORDS = 300_000
#: Above every count: the string cannot be counted by itself.
UNSURE = 1 << 40
#: How the tokenizer cuts text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?=\p{White_Space}|\Z)|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's file.

    Printable Latin-1 characters stand for themselves, the other bytes in
    turn for the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Merges in order of priority, as pairs of byte strings, and the special strings."""

    merges: list[tuple[bytes, bytes]]
    special: list[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` of the byte-level BPE kind; another kind is an error."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    if data["model"]["type"] != "BPE" or (data["pre_tokenizer"] or {}).get("type") != "ByteLevel" \
            or data["normalizer"] or data["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters = byte_letters()
    to_bytes = lambda token: bytes(letters[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    return Vocabulary([(to_bytes(a), to_bytes(b)) for a, b in merges],
                      [t["content"] for t in data["added_tokens"]])


class Transducer:
    """Counts the tokens of a word by one transition for each byte.

    The last token of a prefix is the one token that ends there and may
    follow the last token before it. Which one it is can depend on any
    position from which a token could still reach beyond the prefix. A state
    is therefore the list of these positions (as bytes back from here), each
    with the last token and the count up to there, against the count now; and
    the bytes since the first of them.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], states: int = STATES):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.made = {a + b: (i, a, b) for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.beginnings = {t[:k] for t in self.tokens for k in range(len(t))}
        self.most = states
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = (b"", ((0, None, 0),))
        self.states, self.numbers, self.steps = [start], {start: 0}, {}
        self.follows.clear()

    def may_follow(self, a: bytes | None, b: bytes) -> bool:
        """Whether the two tokens, side by side, are an encoding.

        They are unless some merge would have joined them across the border.
        The merges that made them are undone, the latest first, to see which
        parts met at the border, and until when. Of equal merges the left one
        comes first.
        """
        if a is None:
            return True
        known = self.follows.get((a, b))
        if known is not None:
            return known
        pair, until_a, until_b = (a, b), len(self.ranks), len(self.ranks)
        while True:
            rank = self.ranks.get((a, b))
            if rank is not None and rank < until_a and rank <= until_b:
                known = False
                break
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                known = True
                break
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                until_a, _, a = made_a
            else:
                until_b, b, _ = made_b
        self.follows[pair] = known
        return known

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        end, positions = self.states[state]
        end += bytes([byte])
        ends = [(end[len(end) - 1 - back:], last, n) for back, last, n in positions]
        # Every byte is a token, so some token ends here.
        token, count = next((t, n + 1) for t, last, n in ends
                            if t in self.tokens and self.may_follow(last, t))
        still = [(len(t), last, n - count) for t, last, n in ends if t in self.beginnings]
        made = (end[len(end) - still[0][0]:] if still else b"", (*still, (0, token, 0)))
        number = self.numbers.get(made)
        if number is None:
            number = self.numbers[made] = len(self.states)
            self.states.append(made)
        return number, count

    def count(self, word: bytes) -> int:
        if len(self.states) > self.most or len(self.follows) > 4 * self.most:
            self._forget()
        state = total = 0
        steps = self.steps
        for byte in word:
            key = state << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._step(state, byte)
            state = step[0]
            total += step[1]
        return total


class _Memory(dict):
    """What ``count`` says of the strings seen lately."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        if len(self) >= WORDS:
            self.clear()
        n = self[text] = self.count(text)
        return n


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk adds to a count: ``inner`` tokens between two unfinished ends.

    A chunk without a certain cut is all ``head``, and has no ``tail``.
    """

    head: str
    inner: int = 0
    tail: str | None = None


class TokenCounter:
    """Token counts of whole texts."""

    def __init__(self, vocabulary: Vocabulary, chunk: int = CHUNK):
        self.transducer = Transducer(vocabulary.merges)
        self.spaced = _Memory(self._after_space)
        self.split = regex.compile(SPLIT)
        # Special strings are one token wherever they stand; the longest at a place wins.
        special = sorted(vocabulary.special, key=len, reverse=True)
        if any(" " in s for s in special):
            raise ValueError("special strings with spaces are not supported")
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.chunk = chunk

    def piece(self, text: str) -> int:
        """Tokens of a text that no word crosses the ends of.

        Words rarely cross a space, so what stands between two spaces is
        looked up as one string; texts where white space meets a space, or
        with special strings, are cut by the tokenizer's expression instead.
        """
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._cut_and_count, parts))
        first, *rest = text.split(" ")
        if not rest:
            return self._cut_and_count(text)
        last = rest.pop()
        total = sum(map(self.spaced.__getitem__, rest))
        if total >= UNSURE or not first or first[-1].isspace():
            return self._cut_and_count(text)
        return self._cut_and_count(first) + total + self._cut_and_count(" " + last)

    def _after_space(self, text: str) -> int:
        return UNSURE if not text or text[-1].isspace() else self._cut_and_count(" " + text)

    def _cut_and_count(self, text: str) -> int:
        words = [text] if text[1:].isalpha() and text[0] == " " else self.split.findall(text)
        return sum([self.transducer.count(w.encode("utf-8", "surrogatepass")) for w in words])

    def chunk_map(self, text: str) -> ChunkMap:
        """A word always ends before a space that follows something other than white space."""
        first = _cut(text, 1, 1)
        if first is None:
            return ChunkMap(text)
        last = _cut(text, len(text) - 1, -1)
        return ChunkMap(text[:first], self.piece(text[first:last]), text[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if a.tail is None and b.tail is None:
            return self.chunk_map(a.head + b.head)
        if a.tail is None:
            joined = self.chunk_map(a.head + b.head)
            return (ChunkMap(joined.head, b.inner, b.tail) if joined.tail is None else
                    ChunkMap(joined.head, joined.inner + self.piece(joined.tail) + b.inner, b.tail))
        joined = self.chunk_map(a.tail + b.head)
        if b.tail is None:
            return (ChunkMap(a.head, a.inner, joined.head) if joined.tail is None else
                    ChunkMap(a.head, a.inner + self.piece(joined.head) + joined.inner, joined.tail))
        return ChunkMap(a.head, a.inner + self.piece(a.tail + b.head) + b.inner, b.tail)

    def count(self, text: str | None) -> int:
        """Tokens of the text; null and empty texts have none."""
        if not text:
            return 0
        if len(text) <= self.chunk:
            return self.piece(text)
        maps = [self.chunk_map(text[i:i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:    # neighbours in pairs, so that long ends are joined few times
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        return self.piece(maps[0].head) + maps[0].inner + self.piece(maps[0].tail or "")


def _cut(text: str, at: int, step: int) -> int | None:
    while 0 < at < len(text):
        at = text.find(" ", at) if step > 0 else text.rfind(" ", 0, at + 1)
        if at <= 0:
            return None
        if not text[at - 1].isspace():
            return at
        at += step
    return None


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text's encoding; such a column is replaced.

    A null or empty text has no tokens. Repeated rows stay and count alike.
    """
    made: list[TokenCounter] = []

    def compute(texts: Iterable) -> list[pa.Array]:
        if not made:
            made.append(TokenCounter(vocabulary))
        return [pa.array([made[0].count(t.as_py()) for t in texts], pa.int64())]

    return add_columns(docs, "n_tokens long", compute, ["text"])


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens.

    ``tokenizer`` is the path of a ``tokenizer.json`` that the driver can read.
    """
    counted = count_tokens(documents(spark, tables_dir), read_vocabulary(tokenizer))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
