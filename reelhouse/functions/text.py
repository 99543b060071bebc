"""Column expressions that clean raw scraped text.

Every function here takes and returns a ``Column`` built only from Spark
built-ins, so the work stays inside whole-stage code generation and never
enters a Python worker. NULL input gives NULL output throughout, and none of
the results depend on the session's ANSI (strict cast) setting.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The character class Java's \s matches: space, tab, LF, VT, FF and CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# Delimiter between the names of a genre, director or cast list.
LIST_DELIMITER = ", "

# Patterns the listing site's cells are parsed with (Java regex syntax).
START_YEAR_PATTERN = r"\((\d{4})"
END_YEAR_PATTERN = r"\(\d{4}–(\d{4})\)"  # the dash is an en dash, U+2013
DIRECTOR_PATTERN = r"(?s)Directors*:(.*?)\|"
CAST_PATTERN = r"(?s)Stars*:\n+(.{0,1000})"

_INT_TEXT = r"^" + ASCII_WHITESPACE + r"*([+-]?)(\d*)(?:\.\d*)?" + ASCII_WHITESPACE + r"*\z"
_FLOAT_TEXT = (
    r"^" + ASCII_WHITESPACE + r"*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    + ASCII_WHITESPACE + r"*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_string(c: Column | str) -> Column:
    """Any column as text."""
    return _col(c).cast("string")


def strip_text(c: Column | str) -> Column:
    """Delete every line feed, inner ones too, then trim outer U+0020 spaces.

    Tabs, carriage returns and no-break spaces are kept, even at the ends.
    """
    return F.trim(F.regexp_replace(_col(c), "\n", ""))


def regex_extract(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Text of ``group`` in the leftmost match; ``''`` when nothing matches."""
    return F.regexp_extract(_col(c), pattern, group)


def regex_replace(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace every match; ``$1`` in the replacement refers to a group."""
    return F.regexp_replace(_col(c), pattern, replacement)


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of ASCII whitespace by one space, without trimming."""
    return regex_replace(c, ASCII_WHITESPACE + "+", " ")


def split_list(c: Column | str, delimiter_regex: str = LIST_DELIMITER) -> Column:
    """Split text at every match of a regex; pieces untrimmed, empties kept."""
    return F.split(_col(c), delimiter_regex, -1)


def blank_to_null(c: Column | str) -> Column:
    """Exactly ``''`` becomes NULL; every other value, ``' '`` too, stays."""
    return F.nullif(_col(c), F.lit(""))


def parse_int(c: Column | str) -> Column:
    """Lenient 32-bit integer parse of text with thousands commas.

    Commas are deleted. The rest, outer ASCII whitespace ignored, must be an
    optional sign, digits and an optional fraction, with at least one digit;
    the fraction is truncated toward zero. Anything else, or a value outside
    the int range, gives NULL.
    """
    text = F.regexp_replace(_col(c), ",", "")
    matches = text.rlike(_INT_TEXT) & text.rlike(r"\d")
    sign = F.regexp_extract(text, _INT_TEXT, 1)
    digits = F.regexp_extract(text, _INT_TEXT, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(matches, whole.try_cast("int"))


def parse_float(c: Column | str) -> Column:
    """32-bit float parse after deleting every comma; NULL for non-numbers.

    ``'6,1'`` becomes 61.0. Only plain decimal spellings with an optional
    exponent are accepted, so ``'N/A'``, ``'$7.5M'`` and ``''`` give NULL.
    """
    text = F.regexp_replace(_col(c), ",", "")
    bare = F.regexp_replace(text, "^" + ASCII_WHITESPACE + "+|" + ASCII_WHITESPACE + "+$", "")
    return F.when(text.rlike(_FLOAT_TEXT), bare.try_cast("float"))


def start_year(c: Column | str) -> Column:
    """First four digits directly after a ``(``, as an int."""
    return blank_to_null(regex_extract(c, START_YEAR_PATTERN)).try_cast("int")


def end_year(c: Column | str) -> Column:
    """Last year of an ended range ``(YYYY–YYYY)`` (en dash), as an int."""
    return blank_to_null(regex_extract(c, END_YEAR_PATTERN)).try_cast("int")


def genre_list(c: Column | str) -> Column:
    """Raw genre cell to an array: strip, then split at every ``', '``.

    There is no blank check, so a whitespace-only cell gives ``['']``.
    """
    return split_list(strip_text(c))


def director_list(c: Column | str) -> Column:
    """Director names between ``Director(s):`` and the next ``|``.

    LFs are deleted and elements are not trimmed. A block without a pipe, or
    with nothing between the colon and the pipe, gives NULL.
    """
    names = F.regexp_replace(regex_extract(c, DIRECTOR_PATTERN), "\n", "")
    return split_list(blank_to_null(names))


def cast_list(c: Column | str) -> Column:
    """Cast names: up to 1,000 characters after ``Star(s):`` and its LFs.

    The text is stripped like :func:`strip_text`; blank gives NULL.
    """
    names = strip_text(regex_extract(c, CAST_PATTERN))
    return split_list(blank_to_null(names))


def _casefold(values: pd.Series) -> pd.Series:
    return values.str.casefold()


def fold_name(c: Column | str) -> Column:
    """Comparison key for names typed with different case or spacing.

    Every run of Unicode whitespace, no-break spaces included, becomes one
    space and outer spaces go (JVM built-ins); then full Unicode case
    folding, so ``'ß'`` and ``'SS'`` meet. Spark has no built-in case fold,
    so that one step is an Arrow-batched pandas UDF; callers apply it to
    distinct names, after grouping, not to every raw row.
    """
    spaced = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    return F.pandas_udf(_casefold, "string")(spaced)
