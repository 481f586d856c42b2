"""Parsing for CSV records with an unknown number of fields.

``from_csv`` requires a single schema for all rows and silently repairs malformed quoting, so it
can neither read files with different schemas together nor detect corrupt records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column

# One RFC 4180 field. Possessive quantifiers keep matching time linear in the record length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def strip_bom(record: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM) from a record."""
    return F.regexp_replace(record, "\\A\ufeff", "")


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    record = as_column(record)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes in a field from ``split_raw_fields``."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
