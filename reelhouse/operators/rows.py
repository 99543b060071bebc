"""Row-level table steps: incomplete rows and repeated rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (or every ``subset`` column).

    NaN also counts as missing; ``''`` and whitespace are values.
    """
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def drop_duplicates(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Each distinct whole row once, NULL equal to NULL.

    Runs as a partial aggregate before the shuffle and a final one after it,
    so repeated rows are collapsed map-side before they travel.
    """
    if subset is None:
        return df.distinct()
    return df.dropDuplicates(list(subset))
