"""Column expressions for cleaning and comparing strings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as missing values in CSV input. A marker must match the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    # Trim cost scales with the size of the character set, so use a smaller set for ASCII strings.
    ascii_whitespace = WHITE_SPACE.encode("ascii", "ignore").decode()
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, ascii_whitespace).otherwise(WHITE_SPACE))


def fold_case(text: ColumnOrName) -> Column:
    """Return a case-folded key for case-insensitive comparison.

    Round-tripping through uppercase unifies forms such as the sharp s and "ss". It would also
    conflate the dotless i with "i", so the dotless i is first replaced with a Unicode noncharacter.
    """
    escaped = F.replace(
        text, F.lit("\N{LATIN SMALL LETTER DOTLESS I}"), F.lit("\uffff")
    )
    return F.lower(F.upper(F.lower(escaped)))


def normalize_text(
    text: ColumnOrName, case: Literal["lower", "fold"] = "lower"
) -> Column:
    """Trim a string, then lowercase it for grouping or case-fold it for comparison."""
    return {"lower": F.lower, "fold": fold_case}[case](strip(text))


def equals_ignore_case(text: ColumnOrName, value: str) -> Column:
    """Check whether the trimmed text equals ``value``; case-insensitive but accent-sensitive."""
    return normalize_text(text, "fold") == fold_case(F.lit(value))


def has_value(text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check that a string is not a missing-value marker. Return null for null input."""
    return ~as_column(text).isin(*markers)


def null_if_missing(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace exact matches of ``markers`` with null, leaving other values unchanged."""
    return F.when(has_value(text, markers), as_column(text))


def is_present(text: ColumnOrName) -> Column:
    """Return a filter predicate that matches non-null, non-empty strings."""
    return as_column(text) != ""
