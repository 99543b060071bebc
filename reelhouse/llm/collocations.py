"""Word collocations: phrases whose words meet more often than their parts let expect.

Phrases are counted in suffix trees, cut off at the longest phrase. Every word
begins a suffix. The suffixes are partitioned by the words they begin with:
first words are dealt into groups that fit in memory, and a beginning too
frequent for one group is dealt by its next word as well. A task builds the
subtree of one group on its own, by sorting it, and reads how often a phrase
occurs from the totals of the leaves below it.

Words end at spaces and tabs. No phrase crosses a punctuation mark or a line
end. A-Z count as lower case, and each language is counted apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import documents, stored

#: Bytes of text whose suffixes make one group, about.
GROUP_BYTES = 8_000_000
#: Bytes of text that a task cuts into suffixes in one go, about.
SLICE_BYTES = 8_000_000
MARKS = b".,;:!?\n\x0b\x0c\r"
_TO_DOT = bytes.maketrans(MARKS, b"." * len(MARKS))


def _slices(batches):
    """(lang, text) with all marks as dots, of about ``SLICE_BYTES``, from batches of (lang, text)."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text.lower().translate(_TO_DOT)
            while len(text) > SLICE_BYTES and (cut := text.find(b".", SLICE_BYTES)) >= 0:
                yield lang, text[:cut]
                text = text[cut:]
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield from ((lang, b".".join(texts)) for lang, texts in waiting.items())
                waiting, size = {}, 0
    yield from ((lang, b".".join(texts)) for lang, texts in waiting.items())


def _suffixes(text: bytes, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct suffixes of up to ``longest`` words, and how often each occurs.

    The words come as a dictionary and a matrix of places in it, -1 after the
    last word of a piece.
    """
    coded = pa.array(text.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    dot = words.index(b".").as_py()
    codes = np.append(np.where(codes == dot, -1, codes), [-1] * longest)
    rows = np.empty((len(codes) - longest, longest), dtype=np.int64)
    for k in range(longest):
        rows[:, k] = codes[k:len(codes) - longest + k]
        if k:
            rows[rows[:, k - 1] < 0, k] = -1
    rows = rows[rows[:, 0] >= 0]
    key = rows[:, 0]
    for k in range(1, longest):
        _, at, key, times = np.unique(key * (len(words) + 1) + rows[:, k] + 1, return_index=True,
                                      return_inverse=True, return_counts=True)
    if longest == 1:
        _, at, times = np.unique(key, return_index=True, return_counts=True)
    return words, rows[at], times


def _phrases(words: pa.Array, rows: np.ndarray) -> pa.Array:
    """The words of each row, joined by spaces."""
    return pc.binary_join_element_wise(
        *[words.take(pa.array(column, mask=column < 0)) for column in rows.T], b" ", null_handling="skip")


def _runs(rows: np.ndarray, depth: int) -> np.ndarray:
    """Where the first ``depth`` words of the sorted ``rows`` change."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)
    return np.flatnonzero(new)


def _subtree(rows: np.ndarray, times: np.ndarray):
    """(depth, first words, occurrences) of the nodes over all suffixes, level by level."""
    order = np.lexsort(rows.T[::-1])
    rows, times = rows[order], times[order]
    for depth in range(1, rows.shape[1] + 1):
        starts = _runs(rows, depth)
        totals = np.add.reduceat(times, starts)
        whole = rows[starts, depth - 1] >= 0
        yield depth, rows[starts[whole], :depth], totals[whole]


def _frequent_beginnings(texts: DataFrame, longest: int, groups: int) -> DataFrame:
    """(lang, depth, phrase, n): word totals at depth 0, and the beginnings that may need to be split.

    A slice reports those that hold an eighth of a group's share of its words,
    so one that holds a quarter of a group in all is never missed.
    """
    def count(batches):
        for lang, text in _slices(batches):
            if not text.replace(b".", b" ").strip():
                continue
            words, rows, times = _suffixes(text, longest)
            found = [(0, pa.array([b""]), np.array([times.sum()]))]
            for depth, nodes, n in _subtree(rows, times):
                often = n * 8 * groups >= times.sum()
                if groups > 1 and depth < longest and often.any():
                    found.append((depth, _phrases(words, nodes[often]), n[often]))
            for depth, phrases, n in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array([depth] * len(n), pa.int32()), phrases.cast(pa.binary()),
                     pa.array(n, pa.int64())], names=["lang", "depth", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, depth int, phrase binary, n long").groupBy(
        "lang", "depth", "phrase").agg(F.sum("n").alias("n"))


def _dealt(texts: DataFrame, longest: int, groups: int, split: dict[tuple[str, int], list[bytes]]) -> DataFrame:
    """Suffixes by group, a batch of them in each row, with how often they occur."""
    def deal(batches):
        for lang, text in _slices(batches):
            if not text.replace(b".", b" ").strip():
                continue
            words, rows, times = _suffixes(text, longest)
            hashes = np.append(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False), np.uint64(0))
            mixed = hashes[rows[:, 0]]
            inside = np.arange(len(rows))
            for depth in range(1, longest):
                inside = inside[pc.is_in(_phrases(words, rows[inside, :depth]), pa.array(
                    split.get((lang, depth), []), pa.binary())).to_numpy(zero_copy_only=False)]
                mixed[inside] = (mixed[inside] ^ (mixed[inside] >> np.uint64(31))) * np.uint64(
                    0x9E3779B97F4A7C15) + hashes[rows[inside, depth]]
            group = ((mixed >> np.uint64(11)) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            starts = _runs(group[order, None], 1)
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            listed = lambda values: pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[order][starts]), pa.array([lang] * len(starts)),
                 pc.binary_join(listed(_phrases(words, rows[order])), b"\n"), listed(pa.array(times[order], pa.int64()))],
                names=["group", "lang", "suffixes", "times"])

    return texts.mapInArrow(deal, "group int, lang string, suffixes binary, times array<long>")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10,
                  group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times, and the words of each language.

    Returns (lang, phrase, words, n) and (lang, n). Documents (lang, text)
    without text have no words, and those without a language share ``und``.
    Repeated rows count each time. Other columns are passed over. The driver
    gets, at most, eight beginnings for each group and phrase length.
    """
    texts = docs.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    groups = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // group_bytes))
    beginnings = stored(_frequent_beginnings(texts, longest, groups), "phrase-beginnings")
    totals = beginnings.where("depth = 0").select("lang", "n")
    share = (totals.agg(F.sum("n")).first()[0] or 0) / (8 * groups)
    split: dict[tuple[str, int], list[bytes]] = {}
    for row in beginnings.where((F.col("depth") > 0) & (F.col("n") >= share)).collect():
        split.setdefault((row["lang"], row["depth"]), []).append(bytes(row["phrase"]))

    def grow(table: pa.Table) -> pa.Table:
        """Nodes that occur often enough, or whose suffixes are split over groups."""
        lang = table.column("lang")[0].as_py()
        lines = pc.list_flatten(pc.split_pattern(table.column("suffixes"), b"\n")).combine_chunks()
        lists = pc.split_pattern(lines, b" ")
        coded = lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(lists).to_numpy()
        rows = np.full((len(lines), longest), -1, dtype=np.int64)
        rows[np.arange(longest) < sizes[:, None]] = coded.indices.to_numpy()
        out = []
        for depth, nodes, n in _subtree(rows, pc.list_flatten(table.column("times")).to_numpy()):
            parts = pa.array(split.get((lang, depth), []), pa.binary())
            keep = n >= least
            if len(parts):
                keep |= pc.is_in(_phrases(coded.dictionary, nodes), parts).to_numpy(zero_copy_only=False)
            out.append(pa.table({"lang": pa.array([lang] * int(keep.sum()), pa.string()),
                                 "phrase": _phrases(coded.dictionary, nodes[keep]).cast(pa.string()),
                                 "words": pa.array([depth] * int(keep.sum()), pa.int32()),
                                 "n": pa.array(n[keep], pa.int64())}))
        return pa.concat_tables(out)

    found = (_dealt(texts, longest, groups, split).groupBy("group", "lang")
             .applyInArrow(grow, "lang string, phrase string, words int, n long"))
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), totals


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(15,0)")


def rank_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000,
                      contained_percent: int = 50, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two
    where ``1000000 * a * a / (l * r)`` is least; ``l`` and ``r`` count its
    parts, ``n`` the language's words. Phrases that lie in a longer one with
    ``contained_percent`` of their occurrences are left out. Ties are ranked by
    ``a``, then by the bytes of the phrase. For documents see :func:`count_phrases`.
    """
    counted, totals = count_phrases(docs, longest, least, group_bytes)
    counted = stored(counted, "phrase-counts")
    phrases = counted.where("words > 1").withColumnRenamed("n", "a")
    within = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1),
        lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " ")))))
    longer = (phrases.where("words > 2").select("lang", "a", within.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    candidates = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))

    parts = F.split("phrase", " ")
    cuts = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("cut"), F.lit(True).alias("left"), F.array_join(F.slice(parts, F.lit(1), k), " ").alias("part")),
        F.struct(k.alias("cut"), F.lit(False).alias("left"),
                 F.array_join(F.slice(parts, k + 1, F.col("words") - k), " ").alias("part"))))))
    # Parts occur at least as often as the phrase, so all of them are counted.
    sides = (candidates.select("lang", "phrase", "a", cuts.alias("c")).select("lang", "phrase", "a", "c.*")
             .join(counted.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
             .groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"),
                                                        F.max(F.when(~F.col("left"), F.col("n"))).alias("r")))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (_exact("a") * _exact("a")), _exact("l") * _exact("r"))
    least_cut = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (sides.groupBy("lang", "phrase", "a").agg(least_cut).select("lang", "phrase", "a", "best.*")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    return rank_collocations(documents(spark, tables_dir))
