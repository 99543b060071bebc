"""Dense, repeatable surrogate keys computed in parallel.

A global ``row_number()`` over an unpartitioned window sends every row to
one task. Instead the rows are range-partitioned on the order key, sorted
within each partition and stamped with their partition and position there;
that stamped table is checkpointed once, so the assignment cannot change if
a stage is recomputed. The row count of each partition (one small number
per partition) then gives the offset of its first id, and

    id = offset[partition] + position in partition + 1.

The ids equal a global ``row_number()`` in the given order, whichever range
boundaries Spark's sampler picks, so the same input always gets the same
ids. Equal keys are interchangeable rows; range partitioning keeps them in
one partition, so callers order by a key that is unique or nearly so.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir

INT_MAX = 2**31 - 1

_BUCKET = "__key_bucket"
_POSITION = "__key_position"


@dataclass(frozen=True)
class Keyed:
    """A table with a dense id column and the number of rows it holds."""

    df: DataFrame
    rows: int


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions is not None:
        return max(1, partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_dense_ids(df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id",
                     id_type: str = "int", partitions: int | None = None) -> Keyed:
    """Add ``id_col`` numbering the rows 1..N in ``order_by`` order.

    ``order_by`` columns sort ascending with NULLs first unless given as
    explicit sort expressions. Strings compare by code point. Fails if the
    ids would not fit ``id_type`` (``int`` or ``bigint``).
    """
    shared_dir(df.sparkSession)  # checkpointing needs shared storage
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    n = _partitions(df, partitions)
    stamped = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_POSITION, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = dict(stamped.groupBy(_BUCKET).count().collect())
    offsets, total = [], 0
    for bucket in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(bucket, 0)
    if id_type == "int" and total > INT_MAX:
        raise ValueError(f"{total} rows do not fit 32-bit ids in column {id_col!r}")
    # The position column holds the partition index in its upper bits and
    # the row's place within the partition in the lower 33 bits.
    position = F.col(_POSITION).bitwiseAND(F.lit((1 << 33) - 1))
    offset = (F.array(*[F.lit(o) for o in offsets])[F.col(_BUCKET)]
              if offsets else F.lit(0))
    ids = (offset.cast("long") + position + F.lit(1)).cast(id_type)
    cols = [F.col(f"`{c}`") for c in df.columns]
    return Keyed(stamped.select(ids.alias(id_col), *cols), total)
