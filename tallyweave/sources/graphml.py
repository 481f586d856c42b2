"""Distributed GraphML reader and writer for exchanging data with graph tools.

Spark's XML writer would emit a separate root element in each part file. This module instead writes
one element per text line, so concatenating the part files in name order yields a single document.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources.files import safe_overwrite_writer

log = logging.getLogger(__name__)

_HEAD, _NODES, _EDGES, _TAIL = range(4)

_INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# Parsers normalise raw tabs and line breaks, so these are escaped along with the markup characters.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def write_graphml(nodes: DataFrame, edges: DataFrame, path: str) -> str:
    """Write an undirected graph as GraphML, overwriting ``path``.

    ``nodes`` must have an ``id`` column; every other column becomes a string attribute of the same
    name. ``edges`` must have ``source, target, weight``. Characters invalid in XML 1.0 are removed.
    """
    attributes = [name for name in nodes.columns if name != "id"]
    header_lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<graphml xmlns="http://graphml.graphdrawing.org/xmlns">',
        *(
            f'<key id="{a}" for="node" attr.name="{a}" attr.type="string"/>'
            for a in attributes
        ),
        '<key id="weight" for="edge" attr.name="weight" attr.type="long"/>',
        '<graph edgedefault="undirected">',
    ]
    header_and_footer = nodes.sparkSession.range(1, numPartitions=1).select(
        F.stack(
            *map(
                F.lit,
                (2, _HEAD, "\n".join(header_lines), _TAIL, "</graph>\n</graphml>"),
            )
        )
    )
    data_template = "".join(f'<data key="{name}">%s</data>' for name in attributes)
    node_xml = F.format_string(
        f'<node id="%s">{data_template}</node>', *map(_escape_xml, ["id", *attributes])
    )
    edge_xml = F.format_string(
        '<edge source="%s" target="%s"><data key="weight">%s</data></edge>',
        _escape_xml("source"),
        _escape_xml("target"),
        "weight",
    )
    lines = (
        header_and_footer.toDF("section", "line")
        .union(nodes.select(F.lit(_NODES), node_xml))
        .union(edges.select(F.lit(_EDGES), edge_xml))
    )
    safe_overwrite_writer(lines.orderBy("section", "line").select("line"), path).text(
        path
    )
    log.info("saved %s", path)
    return path


def read_graphml(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_graphml`` into the columns ``kind, id, target, data``.

    ``kind`` is "node" or "edge", an edge's ``id`` is its source, and ``data`` maps attribute
    names to string values.
    """
    element = F.from_xml(
        "value",
        "_id STRING, _source STRING, _target STRING, data ARRAY<STRING>",
        {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"},
    )
    # Extract keys separately: ``from_xml`` turns blank values into null when it parses both.
    keys = F.regexp_extract_all("value", F.lit('<data key="([^"]*)">'))
    return (
        spark.read.text(path)
        .withColumn("kind", F.regexp_extract("value", "^<(node|edge) ", 1))
        .filter("kind != ''")
        .select("kind", keys.alias("keys"), element.alias("element"))
        .selectExpr(
            "kind",
            "coalesce(element._id, element._source) AS id",
            "element._target AS target",
            "map_from_arrays(keys, element.data) AS data",
        )
    )


def _escape_xml(column: str) -> Column:
    text = F.regexp_replace(
        F.coalesce(F.col(column).cast("string"), F.lit("")), _INVALID_XML_CHARS, ""
    )
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text
