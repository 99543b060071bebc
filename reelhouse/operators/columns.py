"""Column-level table steps: names, projection, renames, blanks, unnesting.

Each step is one projection, so Catalyst collapses a chain of them into a
single ``Project`` and prunes unused columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.functions.text import blank_to_null


def normalized_name(name: str, strip: bool = True) -> str:
    """Lower-case a column name and turn each ``-`` and space into ``_``.

    With ``strip`` the outer whitespace is removed first. Runs are not
    collapsed and other characters stay, so ``RunTime`` gives ``runtime``
    and ``ONE-LINE`` gives ``one_line``.
    """
    if strip:
        name = name.strip()
    return name.lower().replace("-", "_").replace(" ", "_")


def normalized_names(names: Iterable[str], strip: bool = True) -> list[str]:
    """Normalize every name; fail naming both sides when two would collide."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for raw in names:
        new = normalized_name(raw, strip)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}"
            )
        seen[new] = raw
        out.append(new)
    return out


def normalize_columns(df: DataFrame, strip: bool = True) -> DataFrame:
    """Rename every column with :func:`normalized_name`; data is untouched."""
    return df.toDF(*normalized_names(df.columns, strip))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove one column; an unknown name changes nothing."""
    return df.drop(column)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give columns new names; unknown source names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def blank_as_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn exactly ``''`` into NULL in the listed string columns, or all.

    Non-string columns, arrays included, are skipped; ``' '`` stays.
    """
    wanted = None if columns is None else set(columns)
    changes = {
        f.name: blank_to_null(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
    }
    return df.withColumns(changes) if changes else df


def explode_list(df: DataFrame, array_column: str, keep: Iterable[str] = (),
                 alias: str | None = None) -> DataFrame:
    """One row per array element beside the parent's ``keep`` columns.

    NULL and empty arrays give no rows; repeats give repeated rows.
    """
    return df.select(*[F.col(f"`{c}`") for c in keep],
                     F.explode(F.col(f"`{array_column}`")).alias(alias or array_column))
