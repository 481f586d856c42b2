"""Parallel, block-wise record splitting for CSV files with line breaks in quoted fields.

Spark reads a multiline CSV file in one task, since a task cannot know whether its block starts
inside a quoted field. However, each line's final quote state can be computed independently for
both initial states: ``opens`` means it ends inside quotes when it starts outside, and ``stays``
means it ends inside quotes when it starts inside. The same two flags summarise a block. A prefix
scan over a file's blocks therefore gives each block's initial state, and a prefix scan over a
block's lines gives its record boundaries.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.joins import MAX_BROADCAST_BYTES
from tallyweave.sources.files import read_first_bytes
from tallyweave.workspace import checkpoint, run_with_metrics, clone_session

# Only a leading quote opens a quoted field. Possessive quantifiers keep matching linear-time.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'
# Spark's parser would treat an unquoted U+FFFF (a Unicode noncharacter) as the end of the record.
_VALID_FIELD = rf'(?:{_OPEN_FIELD}"[ \t]*+|(?!")[^,\uFFFF]*+)'

_BLOCK_KEYS = ["file", "block"]
_RECORD_COLUMNS = ["file", "header", "line_no", "record"]
_BYTES_PER_BLOCK = 96
_SNIFFED_BYTES = 1 << 16
_IS_BLANK = r"record IN ('', '\r')"


class MalformedCsvError(ValueError):
    """Raised when a CSV file contains records that cannot be parsed unambiguously."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``record`` with its source ``file`` and an ``is_header`` flag.

    Records end in LF or CRLF, or in CR if the first one does. Only blocks with multiline fields
    are shuffled. Raises ``MalformedCsvError`` if a file ends inside a quoted field.
    """
    # Both passes must use the same file splits, even if executors are added or lost in between.
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    session = clone_session(spark, {conf_key: min_partitions})
    separator = _detect_line_separator(spark, path)
    lines = _with_line_metadata(session.read.text(path, lineSep=separator))
    blocks, metrics = run_with_metrics(
        checkpoint,
        _compute_block_state(lines),
        unclosed=F.expr("min(if(unclosed, file, NULL))"),
        kinds=F.collect_set("ragged"),
        size=F.sum(F.octet_length("file") + _BYTES_PER_BLOCK),
    )
    if metrics["unclosed"]:
        raise MalformedCsvError(
            f"{metrics['unclosed']} has a quote that is never closed"
        )

    def get_block_lines(multiline: bool) -> DataFrame:
        selected_blocks = blocks.filter(F.col("ragged") == multiline)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
            selected_blocks = F.broadcast(selected_blocks)
        return lines.join(selected_blocks, _BLOCK_KEYS).filter(
            F.lit(multiline in metrics["kinds"])
        )

    records = get_block_lines(False)[_RECORD_COLUMNS].union(
        _reassemble_records(get_block_lines(True), separator)
    )
    return records.filter(f"NOT {_IS_BLANK}").selectExpr(
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record",
        "file",
        "line_no = header AS is_header",
    )


def is_well_formed(record_col: str, max_fields: int) -> Column:
    """Check that a record has at most ``max_fields`` fields and no text after a closing quote."""
    return F.col(record_col).rlike(
        rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD}){{0,{max_fields - 1}}}+\z"
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    for file in sorted(spark.read.text(path).inputFiles()):
        if sample := read_first_bytes(spark, file, _SNIFFED_BYTES):
            return (
                "\r" if re.match(rb'(?:[^"\r\n]|"[^"]*")*\r+[^\r\n]', sample) else "\n"
            )
    return "\n"


def _with_line_metadata(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        line.alias("record"),
        (line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)).alias("opens"),
        (
            ~line.contains('"') | F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES)
        ).alias("stays"),
    )


def _with_quote_state(df: DataFrame, window: str, initial_state: str) -> DataFrame:
    """Add the ``begins_inside`` and ``ends_inside`` quote state flags to each line or block.

    A row with ``opens = stays`` resets the state to that value, and a row with
    ``opens AND NOT stays`` toggles it.
    """
    last_reset = (
        f"last(if(opens = stays, int(opens) + flips, NULL), true) OVER ({window})"
    )
    return (
        df.selectExpr("*", f"sum(int(opens AND NOT stays)) OVER ({window}) AS flips")
        .selectExpr(
            "*",
            f"(coalesce({last_reset}, int({initial_state})) + flips) % 2 = 1 AS ends_inside",
        )
        .selectExpr(
            "*",
            f"coalesce(lag(ends_inside) OVER ({window}), {initial_state}) AS begins_inside",
        )
    )


def _compute_block_state(lines: DataFrame) -> DataFrame:
    """Compute the per-block state needed to assemble lines into records.

    A block is ``ragged`` if it contains part of a multiline record. If its first line continues
    a record, ``origin`` is the block where that record started.
    """
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(
        F.expr("max(if(opens = stays, 2 * line_no + int(opens), NULL)) AS settled"),
        F.expr("collect_list(if(opens AND NOT stays, 2 * line_no, NULL)) AS flipping"),
        F.expr("bool_or(opens) AS any_opens"),
        F.expr("bool_and(stays) AS all_stay"),
        F.expr(f"min(if({_IS_BLANK}, NULL, line_no)) AS first_line"),
    )
    block_flags = block_stats.selectExpr(
        "* EXCEPT (flipping)",
        "size(filter(flipping, at -> at > coalesce(settled, -1))) % 2 AS odd",
        "coalesce(settled % 2, 0) != odd AS opens",
        "coalesce(settled % 2, 1) != odd AS stays",
    )
    window = "PARTITION BY file ORDER BY block"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return _with_quote_state(block_flags, window, "false").selectExpr(
        *_BLOCK_KEYS,
        "begins_inside AS entered_inside",
        "ends_inside AS left_inside",
        "begins_inside OR any_opens AS ragged",
        f"ends_inside AND lead(block) OVER ({window}) IS NULL AS unclosed",
        f"first(first_line, true) OVER ({window}) AS header",
        f"max(if(begins_inside AND all_stay, NULL, block)) OVER ({preceding_window}) AS origin",
    )


def _reassemble_records(lines: DataFrame, separator: str) -> DataFrame:
    """Reassemble records from the lines of blocks that contain multiline records.

    A record that spans blocks is keyed by its starting block, without its starting line.
    """
    block_window = "PARTITION BY file, block"
    record_start = "max(if(begins_inside, NULL, line_no))"
    annotated_lines = _with_quote_state(
        lines, f"{block_window} ORDER BY line_no", "entered_inside"
    ).selectExpr(
        "*",
        f"{record_start} OVER ({block_window} ORDER BY line_no) AS begun",
        f"{record_start} OVER ({block_window}) AS latest",
    )
    grouped_lines = annotated_lines.filter("begins_inside OR ends_inside").groupBy(
        "file",
        "header",
        F.expr("if(begun IS NULL, origin, block)"),
        F.expr("if(left_inside AND begun = latest, NULL, begun)"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "record")))
    reassembled = grouped_lines.agg(
        sorted_lines[0]["line_no"].alias("line_no"),
        F.array_join(sorted_lines["record"], separator).alias("record"),
    )
    return annotated_lines.filter("NOT (begins_inside OR ends_inside)")[
        _RECORD_COLUMNS
    ].union(reassembled[_RECORD_COLUMNS])
