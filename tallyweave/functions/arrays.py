"""Column expressions for arrays of tags and structs. Null arrays are treated as empty."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column
from tallyweave.functions.text import is_present, normalize_text


def list_size(values: ColumnOrName) -> Column:
    """Return the array length, including null elements."""
    return F.coalesce(F.array_size(values), F.lit(0))


def non_empty_values(values: ColumnOrName) -> Column:
    """Remove null and empty strings, preserving order and duplicates."""
    return F.coalesce(F.filter(values, is_present), F.array())


def pluck(records: ColumnOrName, field: str) -> Column:
    """Extract the non-empty values of a string field from an array of structs."""
    return non_empty_values(as_column(records)[field])


def sorted_unique(values: ColumnOrName) -> Column:
    """Return the distinct elements in ascending order; strings sort by code point."""
    return F.coalesce(F.sort_array(F.array_distinct(values)), F.array())


def clean_tags(tags: ColumnOrName) -> Column:
    """Trim, lowercase, deduplicate and sort tags, dropping null and empty values."""
    return sorted_unique(
        non_empty_values(F.transform(tags, lambda tag: normalize_text(tag)))
    )


def join_tags(tags: ColumnOrName, separator: str = ", ") -> Column:
    """Join the non-null tags into a delimited string."""
    return F.coalesce(F.array_join(tags, separator), F.lit(""))


def tags_match(tags: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether any keyword occurs in the space-joined tags, ignoring case.

    Uses substring matching: "rap" matches "trap" and "sound therapy", and "hip hop" matches the
    adjacent tags "hip" and "hop" but not "hip-hop".
    """
    text = F.lower(join_tags(tags, " "))
    return reduce(
        operator.or_, (text.contains(word.lower()) for word in keywords), F.lit(False)
    )
