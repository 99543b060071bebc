"""Helpers that several corpus operations share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.session import new_job_dir

#: What the word rules of this package call white space: space, tab, line ends.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the job's shared folder and read it back.

    Cuts the plan at a table that every executor can reach, so later steps
    read results instead of computing them again.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, rows: int, seed: int = 17) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if fewer.

    The same rows are chosen whenever the table is the same.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
                    < int(buckets * rows / total))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Documents with a 0/1 ``label``: about ``rows`` of them at most.

    Only ids and labels are broadcast, 20 bytes for each of ``rows`` rows, so
    the texts of all other documents stay where they are.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy(
        "doc_id").agg(F.max(label).cast("int").alias("__label"))
    return docs.join(F.broadcast(hash_sample(known, "doc_id", rows)), "doc_id")


def in_fold(doc_id: str, modulus: int, remainder: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder,
                      F.lit(False))


def add_columns(df: DataFrame, ddl: str, compute, inputs: list[str]) -> DataFrame:
    """Append columns that ``compute`` derives from the columns ``inputs``.

    ``compute`` takes the input columns of one Arrow batch and returns one
    array for each column of ``ddl``. The other columns pass through as they
    are. A column of ``df`` that has the name of a new one is replaced.
    """
    extra = StructType.fromDDL(ddl)
    kept = [c for c in df.columns if c not in extra.names]
    places = [df.columns.index(c) for c in inputs]
    pass_on = [df.columns.index(c) for c in kept]
    schema = StructType([df.schema[i] for i in pass_on] + extra.fields)
    names = schema.names

    def run(batches):
        for batch in batches:
            new = compute(*[batch.column(i) for i in places])
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in pass_on] + list(new), names)

    return df.mapInArrow(run, schema)


def ascii_lower(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.translate(_LOWER)


_LOWER = {c: c + 32 for c in range(65, 91)}


def sigmoid(x):
    """The logistic function, safe for large arguments."""
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, dtype=float)))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of documents."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
