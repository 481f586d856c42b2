"""Helpers for validating, selecting and adding columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import quoted


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def select_columns(
    df: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the named columns, failing fast if a required one is missing.

    Missing optional columns are added as null strings. ``headings`` maps column names to accepted
    aliases, such as the headers used in CSV exports.
    """
    headings = headings or {}
    available = set(df.columns)

    def get_accepted_names(name: str) -> list[str]:
        return [name, headings[name]] if name in headings else [name]

    def resolve_column(name: str) -> Column:
        matches = [
            candidate
            for candidate in get_accepted_names(name)
            if candidate in available
        ]
        return F.col(quoted(matches[0])) if matches else F.lit(None).cast("string")

    missing = [
        name for name in required if available.isdisjoint(get_accepted_names(name))
    ]
    if missing:
        expected = ", ".join(" or ".join(get_accepted_names(name)) for name in missing)
        raise MissingColumnsError(
            f"the input lacks {expected}; its columns are {df.columns}"
        )
    return df.select(
        *(resolve_column(name).alias(name) for name in (*required, *optional))
    )


def apply_column_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Copy columns using a target-to-source ``mapping``. All source columns must exist."""
    select_columns(df, list(mapping.values()))
    return df.withColumns(
        {target: F.col(quoted(source)) for target, source in mapping.items()}
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the value once per row regardless of downstream use.

    The optimizer inlines a regular column's expression into each filter that references it.
    Wrapping the value in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))
