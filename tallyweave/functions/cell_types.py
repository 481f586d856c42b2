"""Type inference and casting for string columns. Inference considers every value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from tallyweave.functions.numbers import is_number, to_integer, to_number
from tallyweave.functions.text import strip

NESTED_TYPES = (ArrayType, MapType, StructType)

_LONG, _DOUBLE, _BOOLEAN, _OTHER = 1, 2, 4, 8


def inferred_type(cell: Column) -> Column:
    """Build an aggregate expression that infers the data type of a string column.

    The result is the first of "long", "double", "boolean" and "string" compatible with all values.
    Nulls are compatible with any type; a column with no non-null values is inferred as "double".
    """
    type_flag = (
        F.when(cell.isNull(), 0)
        .when(to_integer(cell).isNotNull(), _LONG)
        .when(is_number(cell), _DOUBLE)
        .when(F.lower(cell).isin("true", "false"), _BOOLEAN)
        .otherwise(_OTHER)
    )
    type_mask = F.coalesce(F.bit_or(type_flag), F.lit(0))
    return (
        F.when(type_mask == _LONG, "long")
        .when(type_mask <= (_LONG | _DOUBLE), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, or null if invalid. Nested types are parsed as JSON."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, NESTED_TYPES):
        return F.from_json(cell, data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return to_number(cell).cast(data_type)
    return strip(cell).try_cast(data_type)
