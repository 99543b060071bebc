"""Secrets in text: known shapes, and strings that look random.

Known shapes are regular expressions. Long tokens that fit none are judged
by two character Markov models, one of random strings and one of ordinary
words and identifiers: a token counts as random if the first makes it
likelier, by enough per character. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import documents, hash_sample

#: kind, expression, least length of the match and of its second group
SHAPES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 0, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
]
#: Tokens that the models judge, and their least length.
TOKEN_LENGTH = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{TOKEN_LENGTH},}}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
WIDTH = len(ALPHABET) + 1    # 0 stands for any other character
#: Documents that labelled strings are taken from, at most (about).
SAMPLE_ROWS = 20_000
#: Part of each model that is even over all characters.
EVEN = 0.05
#: Log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 0.5

#: Steps after which a scan starts a new list, so that long texts take no longer for each match.
_CHUNK = 128
_SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def scan(rows: Column, start: Column, step, item: str) -> Column:
    """All items that ``step`` puts out, going through the array ``rows`` with a state.

    ``step`` takes a struct of the state ``at`` and a short list ``out`` of
    the SQL type ``item``, and a row, and returns such a struct.
    """
    none = F.array().cast(f"array<{item}>")

    def through(state, chunk):
        done = F.aggregate(chunk, F.struct(state["at"].alias("at"), none.alias("out")), step)
        return _bound(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["outs"], F.array(d["out"])).alias("outs")))

    chunks = _bound(rows, lambda r: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(r) - 1, F.lit(0)), F.lit(_CHUNK)), lambda i: F.slice(r, i + 1, _CHUNK)))
    first = F.struct(start.alias("at"), F.array().cast(f"array<array<{item}>>").alias("outs"))
    return F.flatten(F.aggregate(chunks, first, through)["outs"])


def matches(text: Column, regex: str, length: int = 0, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, string), in code points.

    Matches shorter than ``length``, or with a second group shorter than
    ``group``, are dropped after matching. What lies between matches gives
    their places, since Spark returns no positions.
    """
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    second = F.regexp_extract_all(text, F.lit(regex), F.lit(2)) if group else found
    between = F.split(text, regex, -1)
    rows = F.transform(F.arrays_zip(found.alias("m"), second.alias("g"), between.alias("b")),
                       lambda x: F.struct(F.length(x["b"]).alias("gap"), F.length(x["m"]).alias("size"),
                                          F.length(x["g"]).alias("part"), x["m"].alias("string")))

    def step(state, row):
        begin = state["at"] + row["gap"]
        end = begin + F.coalesce(row["size"], F.lit(0))
        match = F.struct(begin.alias("start"), end.alias("end"), row["string"].alias("string"))
        good = (row["size"] >= length) & (row["part"] >= group)    # the last row has no match: null
        return F.struct(end.alias("at"), F.when(good, F.concat(state["out"], F.array(match)))
                        .otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(regex), scan(rows, F.lit(0), step, _MATCH)).otherwise(F.array().cast(f"array<{_MATCH}>"))


_MATCH = "struct<start:int,end:int,string:string>"


def spans(text: Column, kind: str, rank: int, regex: str, length: int = 0, group: int = 0) -> Column:
    """:func:`matches` as (start, rank, kind, end)."""
    return F.transform(matches(text, regex, length, group), lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from ``samples`` (string, is_random).

    Strings of under two characters and null labels teach nothing. A small
    part of each model is even over all characters, so a pair that neither
    has seen tells nothing, and without samples no token counts as random.
    """
    pairs = (samples.where((F.length("string") > 1) & F.col("is_random").isNotNull())
             .select("is_random", F.explode(F.expr(_codes("string"))).alias("pair")))
    seen = {(r["is_random"], r["pair"]): r["count"] for r in
            pairs.groupBy("is_random", "pair").count().collect()}
    ratios = [0.0] * (WIDTH * WIDTH)
    for first in range(WIDTH):
        cells = range(first * WIDTH, (first + 1) * WIDTH)
        total = {c: sum(seen.get((c, p), 0) for p in cells) for c in (True, False)}
        for p in cells:
            a, b = ((1 - EVEN) * seen.get((c, p), 0) / total[c] + EVEN / WIDTH if total[c] else 1 / WIDTH
                    for c in (True, False))
            ratios[p] = round(math.log(a / b), 2)
    return ratios


def _codes(text: str) -> str:
    """SQL for the numbers of each two neighbouring characters of the string ``text``."""
    code = f"instr('{ALPHABET}', substring({text}, {{}}, 1))"
    return (f"transform(sequence(1, length({text}) - 1), "
            f"i -> {code.format('i')} * {WIDTH} + {code.format('i + 1')})")


def randomness(text: str, ratios: list[float]) -> str:
    """SQL for the mean log-likelihood ratio over the character pairs of the string ``text``."""
    table = f"cast(split('{','.join(map(str, ratios))}', ',') as array<double>)"
    return (f"aggregate({_codes(text)}, 0D, (total, pair) -> total + element_at({table}, pair + 1)) "
            f"/ (length({text}) - 1)")


def labelled_strings(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(string, is_random) from about ``rows`` documents at most.

    Random are the secrets that known shapes match (of an assignment, its
    value, from 16 characters) and digests of the texts, in hexadecimal and in
    base 64. Ordinary is the rest of each text, its words joined as in a name
    and cut into strings of 40 characters.
    """
    text = F.coalesce("text", F.lit(""))
    some = hash_sample(docs, "doc_id", rows).select(text.alias("text"))
    digest = F.sha2("text", 256)
    secret = F.flatten(F.array(*[F.regexp_extract_all("text", F.lit(regex), F.lit(2 if group else 0))
                                 for _, regex, _, group in SHAPES]))
    rest = F.col("text")
    for _, regex, _, _ in SHAPES:
        rest = F.regexp_replace(rest, regex, " ")
    names = F.regexp_replace(rest, "[^A-Za-z0-9]+", "_")
    return (some.select(F.explode(F.concat(secret, F.array(digest, F.base64(F.unhex(digest))))).alias("string"),
                        F.lit(True).alias("is_random")).where(F.length("string") >= 16)
            .unionByName(some.select(F.explode(F.regexp_extract_all(names, F.lit(".{2,40}"), F.lit(0)))
                                     .alias("string"), F.lit(False).alias("is_random"))))


def _uncovered(tokens: Column, covers: Column) -> Column:
    """The parts of ``tokens`` that no span of ``covers`` touches, if long enough to judge.

    One pass over both in order of start. The state is the token at hand and
    the place up to which it is dealt with; a last token past the end closes
    the one before.
    """
    event = lambda start, is_token, end, string: F.struct(
        start.alias("start"), F.lit(is_token).alias("token"), end.alias("end"), string.alias("string"))
    last = F.lit(2**31 - 1)
    events = F.array_sort(F.concat(
        F.transform(covers, lambda c: event(c["start"], 0, c["end"], F.lit(""))),
        F.transform(tokens, lambda t: event(t["start"], 1, t["end"], t["string"])),
        F.array(event(last, 1, last, F.lit("")))))
    at = lambda free, start, end, string: F.struct(
        free.alias("free"), start.alias("start"), end.alias("end"), string.alias("string"))

    def step(state, e):
        now = state["at"]
        stop = F.least(now["end"], e["start"])
        part = F.struct(now["free"].alias("start"), stop.alias("end"), F.substring(
            now["string"], now["free"] - now["start"] + 1, stop - now["free"]).alias("string"))
        out = F.when(stop - now["free"] >= TOKEN_LENGTH, F.concat(state["out"], F.array(part))).otherwise(state["out"])
        after = F.when(e["token"] == 1, at(F.greatest(now["free"], e["start"]), e["start"], e["end"], e["string"])).otherwise(
            at(F.greatest(now["free"], e["end"]), now["start"], now["end"], now["string"]))
        return F.struct(after.alias("at"), out.alias("out"))

    return scan(events, at(F.lit(0), F.lit(0), F.lit(0), F.lit("")), step, _MATCH)


def find_secrets(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``base_spans`` (known shapes) and ``secret_spans`` (with random tokens too).

    Spans are (start, rank, kind, end) in order of start, then of kind. Of
    a token that overlaps known shapes, the parts beside them are judged. Null and empty texts have
    no spans. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*[spans(text, kind, i, regex, length, group)
                                   for i, (kind, regex, length, group) in enumerate(SHAPES)]))
    found = F.transform("__tokens", lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(SHAPES)).alias("rank"), F.lit("random").alias("kind"), t["end"].alias("end")))
    return (docs.drop("base_spans", "secret_spans")
            .withColumn("base_spans", base).withColumn("__tokens", matches(text, TOKEN))
            .withColumn("__tokens", _uncovered(F.col("__tokens"), F.col("base_spans")))
            .withColumn("__tokens", F.expr(f"filter(__tokens, t -> {randomness('t.string', ratios)} >= {least})"))
            .withColumn("secret_spans", F.array_sort(F.concat("base_spans", found))).drop("__tokens"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known shape, and where all of them are."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, train(labelled_strings(docs)))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind, _, _, _ in SHAPES]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"),
                        listed("secret_spans").alias("spans"))
