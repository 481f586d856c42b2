"""Parse and validate the raw JSON bodies of playlist pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.columns import with_column_evaluated_once
from tallyweave.sources.tables import PAGE_ITEMS

# STRING would silently coerce an ID of 7 or {} to "7" or "{}". VARIANT preserves the JSON type.
_UNCHECKED_ITEMS = PAGE_ITEMS.replace("STRING", "VARIANT")
_ENVELOPE = (
    f"bodies ARRAY<STRUCT<error: STRING, next: STRING, items: {_UNCHECKED_ITEMS}>>,"
    " seal BIGINT, damaged STRING"
)
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``next_url`` and ``items``, or set ``error_text`` if it is invalid.

    A valid body is exactly one JSON object that has no error field and matches ``PAGE_ITEMS``,
    with string IDs and names. Missing fields are null and unknown fields are ignored.
    """
    # ``from_json`` ignores anything after the first value, so wrap the body in an envelope ending
    # in a checksum. Trailing text then either fails to parse or stops the checksum being read.
    checksum = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit('{"bodies":['),
        "body",
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    page = F.get("_parsed.bodies", 0)
    is_well_formed = F.expr("_parsed.damaged IS NULL AND size(_parsed.bodies) = 1")
    is_page = is_well_formed & (F.col("_parsed.seal") == checksum) & page.isNotNull()
    error_text = (
        F.when(
            ~F.coalesce(is_page, F.lit(False)),
            "not one JSON object in the shape of a page",
        )
        .when(
            page["error"].isNotNull(), F.concat(F.lit("service error: "), page["error"])
        )
        .when(
            F.exists(page["items"]["track"], _track_has_type_mismatch),
            "an id or name is not text",
        )
    )
    is_valid = F.isnull("error_text")
    return (
        with_column_evaluated_once(
            raw_pages, "_parsed", F.from_json(wrapped_body, _ENVELOPE, _STRICT_JSON)
        )
        .withColumn("error_text", error_text)
        .withColumn("next_url", F.when(is_valid, page["next"]))
        .withColumn("items", F.when(is_valid, page["items"].cast(PAGE_ITEMS)))
        .drop("_parsed")
    )


def _track_has_type_mismatch(track: Column) -> Column:
    return _has_type_mismatch(track) | F.exists(track["artists"], _has_type_mismatch)


def _has_type_mismatch(record: Column) -> Column:
    id_type, name_type = (
        F.schema_of_variant(record[field]) for field in ("id", "name")
    )
    return ~id_type.isin("STRING", "VOID") | ~name_type.isin("STRING", "VOID")
