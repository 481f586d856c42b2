"""Column expressions for parsing, clamping and rounding numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column
from tallyweave.functions.text import strip

_PADDED_TEMPLATE = r"\A\p{IsWhite_Space}*+%s\p{IsWhite_Space}*+\z"
_DECIMAL_PATTERN = (
    _PADDED_TEMPLATE % r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
_INTEGER_PATTERN = _PADDED_TEMPLATE % r"[+-]?[0-9]++"


def is_number(text: ColumnOrName) -> Column:
    """Check whether a trimmed string is an ASCII decimal number, with optional sign and exponent.

    A plain cast is too permissive: it also accepts "5f", "1d", "NaN" and "Infinity".
    """
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Cast a string already validated by ``is_number`` to double."""
    return _cast_padded(text, "double")


def to_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if invalid. The result is never NaN."""
    return F.when(is_number(text), parse_number(text))


def to_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 64-bit integer; a decimal point, exponent or overflow yields null."""
    return F.when(as_column(text).rlike(_INTEGER_PATTERN), _cast_padded(text, "long"))


def null_if_nan(number: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(as_column(number).cast("double"), F.lit(None))


def clip(
    number: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a number to the given bounds. Unlike ``greatest``, this preserves nulls."""
    number = clipped = as_column(number)
    if high is not None:
        clipped = F.when(number >= high, float(high)).otherwise(clipped)
    if low is not None:
        clipped = F.when(number <= low, float(low)).otherwise(clipped)
    return clipped


def round_half_even(number: ColumnOrName, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places, scaling in double precision."""
    scale = 10.0**digits
    return F.rint(as_column(number) * scale) / scale


def _cast_padded(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string, retrying with Unicode whitespace trimmed if the first cast fails.

    Casts already ignore ASCII padding, so the fallback is rarely needed.
    """
    return F.coalesce(
        as_column(text).try_cast(data_type), strip(text).try_cast(data_type)
    )
