"""Passages that occur more than once anywhere in a corpus, to the byte.

All suffixes that begin alike would share a bucket of a suffix array. Here
buckets are refined as in bucket-pointer refinement, down to the length that
counts as a repeat: strings of 8 bytes get an identifier, and the identifiers
of two neighbouring places name the string of twice the length, again and
again, so each step reuses what the last one found.

Not every place needs a bucket of its own. Strings of the full length that are
equal have the same smallest inner identifier, at the same distance, so they
share that anchor. The first buckets hold anchors, each for a run of some
dozens of neighbouring strings. A bucket of one is unique and done. Members
whose whole run has an equal are repeats and done. Only where runs of a bucket
differ, at the edges of passages, are they refined: by stretches of 16
strings first, then one by one. Buckets are groups of rows that Spark sorts
and can spill; no task holds one whole. Equal runs that a task meets in one
batch of texts go to their bucket as one row, so copies do not swell it.

Equal strings are recognised by two 64-bit identifiers.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import add_columns, documents, stored

#: Neighbouring strings that are refined together.
STRETCH = 16
#: Places that get identifiers in one go.
_CHUNK = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)
_KEY = ["__id", "__hash"]


def _mixed(a: np.ndarray, b) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def identifiers(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """For 8, 16, 32 ... bytes and for ``length``, an identifier of the string at each place."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64)[:, 0]
    found, size = {8: _mixed(eight, np.uint64(1))}, 8
    while size < length:
        step = min(size, length - size)
        found[size + step] = _mixed(found[size][:-step], found[size][step:])
        size += step
    return found


def _step(limit: int) -> int:
    """The largest of 8, 16, 32 ... up to ``limit``."""
    return 8 << (limit // 8).bit_length() - 1


def anchored_runs(data: np.ndarray, inside: np.ndarray, length: int):
    """Runs of strings with one anchor: (bucket, identifier of the run, first place, strings, anchor).

    ``inside`` tells at which places a string of ``length`` may begin.
    """
    inner = _step(length // 2)
    ids = identifiers(data, length)
    # The upper bits order the inner strings; of equal ones the first counts.
    least = (ids[inner] & ~_PLACE) | np.arange(len(ids[inner]), dtype=np.uint64)
    width = 1
    while width < length - inner + 1:
        step = min(width, length - inner + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = np.flatnonzero(inside)
    anchor = (least[place] & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(place) else place
    strings = np.diff(np.append(starts, len(place)))
    first, anchor = place[starts], anchor[starts]
    whole = ids[length]
    run = _mixed(_mixed(whole[first], whole[first + strings - 1]), strings.astype(np.uint64))
    return ids[inner][anchor], run, first, strings, anchor


def _merged_repeats(runs: np.ndarray) -> np.ndarray:
    """One row for each distinct run of a batch, and the others' strings in as few rows as they fill.

    Rows are (text, bucket, run, first, strings, anchor, times). The others
    are known to repeat, so each gets a bucket of its own that counts double.
    """
    order = np.lexsort((runs["run"], runs["bucket"]))
    new = np.append(True, (runs["bucket"][order][1:] != runs["bucket"][order][:-1])
                    | (runs["run"][order][1:] != runs["run"][order][:-1]))
    starts = np.flatnonzero(new)
    kept = runs[order[starts]]
    kept["times"] = np.diff(np.append(starts, len(order)))
    rest = runs[np.sort(order[~new])]
    if not len(rest):
        return kept
    end = rest["first"] + rest["strings"]
    starts = np.flatnonzero(np.append(True, (rest["text"][1:] != rest["text"][:-1]) | (rest["first"][1:] != end[:-1])))
    known = rest[starts]
    known["strings"] = np.add.reduceat(rest["strings"], starts)
    known["times"] = 2
    known["bucket"] = _mixed(known["bucket"] + known["text"].astype(np.uint64), known["first"].astype(np.uint64))
    return np.concatenate([kept, known])


_RUN = np.dtype([("text", "i8"), ("bucket", "u8"), ("run", "u8"), ("first", "i8"), ("strings", "i8"), ("anchor", "i4"),
                 ("times", "i8")])


def _first_buckets(keyed: DataFrame, length: int) -> DataFrame:
    """The runs of every text: (__id, __hash, bucket, run, first, strings, anchor, times)."""
    names = [*_KEY, "bucket", "run", "first", "strings", "anchor", "times"]

    def find(batches):
        for batch in batches:
            texts = batch.column(2)
            sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
            data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), dtype=np.uint8)
            ends = np.cumsum(sizes)
            found = [np.empty(0, _RUN)]
            for at in range(0, len(data) - length + 1, _CHUNK):
                part = data[at:at + _CHUNK + length - 1]
                inside = np.ones(len(part) - length + 1, bool)
                # No string crosses the end of a text.
                for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part))] - at:
                    inside[max(0, end - length + 1):end] = False
                bucket, run, first, strings, anchor = anchored_runs(part, inside, length)
                runs = np.empty(len(first), _RUN)
                text = np.searchsorted(ends, first + at, "right")
                for name, values in zip(_RUN.names, (text, bucket, run, first + at - (ends - sizes)[text], strings,
                                                     anchor - first, 1)):
                    runs[name] = values
                found.append(runs)
            if not sum(map(len, found)):
                continue
            runs = _merged_repeats(np.concatenate(found))
            text = pa.array(runs["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(text), batch.column(1).take(text), pa.array(runs["bucket"].view(np.int64)),
                 pa.array(runs["run"].view(np.int64)), *[pa.array(runs[c]) for c in names[4:]]], names)

    return keyed.select(*_KEY, F.col("text").cast("binary")).mapInArrow(
        find, "__id long, __hash int, bucket long, run long, first long, strings long, anchor int, times long")


def _stretches(joined: DataFrame, length: int) -> DataFrame:
    """Runs of differing buckets, cut into stretches of strings with their identifiers.

    ``core`` names the bytes that all strings at such distances from the
    anchor have in common.
    """
    text_at, runs_at = joined.columns.index("text"), joined.columns.index("__runs")
    key_at = [joined.columns.index(c) for c in _KEY]
    core = _step(length - STRETCH + 1)
    schema = pa.schema([("__id", pa.int64()), ("__hash", pa.int32()), ("bucket", pa.int64()), ("stretch", pa.int32()),
                        ("core", pa.int64()), ("run", pa.int64()), ("first", pa.int64()), ("open", pa.bool_()),
                        ("strings", pa.list_(pa.int64()))])

    def cut(key, text: bytes, runs: list[dict]):
        data = np.frombuffer(text, dtype=np.uint8)
        for at in range(0, len(data), _CHUNK):
            rows = []
            for r in runs:
                first, last = r["first"] - at, r["first"] - at + r["strings"] - 1
                if 0 <= first < _CHUNK:
                    anchor = first + r["anchor"]
                    for s in range((anchor - last) // STRETCH, (anchor - first) // STRETCH + 1):
                        common = anchor - s * STRETCH
                        rows.append((r["bucket"], s, common, max(first, common - STRETCH + 1), min(last, common), r["open"]))
            if not rows:
                continue
            ids = identifiers(data[at:at + _CHUNK + 2 * length], length)
            bucket, s, common, low, high, is_open = (np.array(c) for c in zip(*rows))
            whole, size = ids[length], high - low + 1
            each = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array([key[0]] * len(rows), pa.int64()), pa.array([key[1]] * len(rows), pa.int32()),
                pa.array(bucket, pa.int64()), pa.array(s, pa.int32()),
                pa.array(_mixed(ids[core][common], ids[core][common + length - STRETCH + 1 - core]).view(np.int64)),
                pa.array(_mixed(_mixed(whole[low], whole[high]), ((common - low) * STRETCH + size).astype(np.uint64)).view(np.int64)),
                pa.array(low + at, pa.int64()), pa.array(is_open),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()),
                                         pa.array(whole[each].view(np.int64)))], schema=schema)

    def run(batches):
        for batch in batches:
            runs = batch.column(runs_at)
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                text = batch.column(text_at)[int(i)].as_py()
                yield from cut([batch.column(k)[int(i)].as_py() for k in key_at],
                               text.encode("utf-8") if isinstance(text, str) else text, runs[int(i)].as_py())

    return joined.mapInArrow(run, "__id long, __hash int, bucket long, stretch int, core long, run long, first long, "
                                  "open boolean, strings array<long>")


def _refined(rows: DataFrame, bucket: list[str], run: str) -> DataFrame:
    """``rows`` with the members of their ``bucket``, how many of these have an equal ``run``, and its place among them."""
    alike = Window.partitionBy(*bucket, run)
    return (rows.repartition(*bucket).withColumn("place", F.row_number().over(alike.orderBy(*_KEY, "first")))
            .withColumn("alike", F.sum("times").over(alike))
            .withColumn("members", F.sum("times").over(Window.partitionBy(*bucket))))


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` (doc_id, text) with ``repeated_spans``: (start, end) in bytes of the UTF-8 text, end exclusive.

    A byte is in a span if a string of ``length`` bytes (32 at least) covers it
    that also begins anywhere else, in the same text or another, overlaps
    included. All copies are marked, the first too, so repeated rows and equal
    texts are marked whole. Texts that are null or shorter than ``length`` have
    no spans. Ids may be null or repeated. A column of that name is replaced.
    """
    keyed = docs.drop("repeated_spans").withColumns({
        "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "__hash": F.hash("text")})
    runs = _refined(_first_buckets(keyed, length), ["bucket"], "run").where("members > 1")
    runs = stored(runs.select(*_KEY, "bucket", "first", "strings", "anchor", (F.col("alike") == 1).alias("open"),
                              ((F.col("alike") < F.col("members")) & (F.col("place") == 1)).alias("differs")), "repeat-runs")

    # Both joins read texts that are dealt out once: the plans of that step are equal.
    differing = runs.where("differs").groupBy(*_KEY).agg(
        F.collect_list(F.struct("bucket", "first", "strings", "anchor", "open")).alias("__runs"))
    stretches = _refined(_stretches(keyed.join(differing, _KEY, "left"), length).withColumn("times", F.lit(1)),
                         ["bucket", "stretch", "core"], "run")
    single = (stretches.where("alike < members and place = 1")
              .select(*_KEY, "bucket", "stretch", "core", "first", "open", F.posexplode("strings").alias("at", "string"))
              .withColumn("equal", F.count("*").over(Window.partitionBy("bucket", "stretch", "core", "string"))))
    found = (runs.where("not open").select(*_KEY, "first", "strings")
             .unionByName(stretches.where("open and alike > 1").select(*_KEY, "first", F.size("strings").cast("long").alias("strings")))
             .unionByName(single.where("open and equal > 1").select(
                 *_KEY, (F.col("first") + F.col("at")).alias("first"), F.lit(1).cast("long").alias("strings"))))
    spans = found.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "strings")).alias("__found"))

    def merge(lists):
        out = []
        for found in lists:
            merged: list[dict] = []
            for first, strings in sorted((r["first"], r["strings"]) for r in found.as_py() or []):
                if merged and first <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], first + strings - 1 + length)
                else:
                    merged.append({"start": first, "end": first + strings - 1 + length})
            out.append(merged)
        return [pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    joined = keyed.join(spans, _KEY, "left")
    return add_columns(joined, "repeated_spans array<struct<start:long,end:long>>", merge, ["__found"]).drop(*_KEY, "__found")


def kept_bytes(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without its ``spans``."""
    at, out = 0, []
    for span in spans:
        out.append(text[at:span["start"]])
        at = span["end"]
    return b"".join(out) + text[at:]


def run_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    def compute(texts, spans):
        rows = []
        for text, found in zip(texts, spans):
            data = (text.as_py() or "").encode("utf-8")
            kept = kept_bytes(data, found.as_py())
            rows.append((len(data), len(data) - len(kept), len(found), sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        return [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])]

    marked = find_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return add_columns(marked, "n_bytes long, n_removed long, n_spans long, kept_sha256 string", compute,
                       ["text", "repeated_spans"]).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
