"""Column expressions for encoding survey answers and mapping codes to labels."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tallyweave.functions import ColumnOrName, as_column
from tallyweave.functions.numbers import null_if_nan
from tallyweave.functions.text import normalize_text, null_if_missing

# Maps trimmed, lowercased answers to yes (1) or no (0).
YES_NO_CODES = {
    "yes": 1,
    "y": 1,
    "true": 1,
    "1": 1,
    "available": 1,
    "provided": 1,
    "no": 0,
    "n": 0,
    "false": 0,
    "0": 0,
    "not available": 0,
    "none": 0,
}

STRING_TYPE = StringType()


def recode_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in ``mapping`` by exact match, returning null for unmapped values."""
    keys_and_values = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*keys_and_values), column)


def yes_no_flag(answer: ColumnOrName, data_type: DataType = STRING_TYPE) -> Column:
    """Encode an answer as 1 (yes), 0 (no) or null (unrecognized), based on ``data_type``.

    Booleans and the numbers 0 and 1 map directly; strings are looked up in ``YES_NO_CODES``.
    Missing-value markers are nulled before normalization, so "None" is null while "none" is 0.
    """
    answer = as_column(answer)
    if isinstance(data_type, BooleanType):
        return answer.cast("int")
    if isinstance(data_type, NumericType):
        return F.when(answer == 1, 1).when(answer == 0, 0)
    return recode_values(normalize_text(null_if_missing(answer)), YES_NO_CODES)


def ordinal_encode(
    answer: ColumnOrName, codes: Mapping[str, int], data_type: DataType = STRING_TYPE
) -> Column:
    """Encode an ordinal answer as a double: numbers pass through, strings map via ``codes``."""
    if isinstance(data_type, NumericType):
        return null_if_nan(answer)
    return recode_values(as_column(answer).cast("string"), codes).cast("double")


def quadrant(
    x: ColumnOrName,
    y: ColumnOrName,
    thresholds: tuple[float, float],
    names: tuple[str, str],
) -> Column:
    """Build a quadrant label such as "Low Stress, High Satisfaction".

    A value equal to its threshold counts as high.
    """

    def label_axis(value: Column, threshold: float, name: str) -> Column:
        return F.when(value >= threshold, f"High {name}").when(
            value < threshold, f"Low {name}"
        )

    x_label, y_label = map(label_axis, (as_column(x), as_column(y)), thresholds, names)
    return F.concat(x_label, F.lit(", "), y_label)
