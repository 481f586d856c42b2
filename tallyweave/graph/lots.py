"""Search bounded-size blocks by partitioning their sources, which avoids shuffling BFS frontiers.

Small blocks are grouped into batches (``lot``). A larger block forms its own batch and is
replicated to several splits (``lane``), each of which processes a subset of its sources. Only the
per-split totals are returned.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph import approaches, brandes, bypasses, path_counts
from tallyweave.graph.rounds import end_round
from tallyweave.operators.joins import lookup
from tallyweave.workspace import run_with_metrics, get_shuffle_partitions

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(approaches)
cloudpickle.register_pickle_by_value(brandes)
cloudpickle.register_pickle_by_value(bypasses)
cloudpickle.register_pickle_by_value(path_counts)

ARCS_PER_LOT = 50_000
# Work is arcs times sources. Each split gets enough to justify the task overhead, and at most about
# a minute of runtime for a block with a hub, or several minutes for a block without one.
MIN_WORK_PER_LANE = 1 << 22
MAX_WORK_PER_LANE = 1 << 35
# A batch with several splits is sent to each split as this many rows of arrays.
PARCELS_PER_LOT = 64


def block_dependencies(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return partial ``dependency`` sums per vertex ``number`` and source ``replicate``.

    The sources are the ``vertices`` with a non-null ``shard``. Edges of other blocks are ignored.
    """
    parallelism = vertices.sparkSession.sparkContext.defaultParallelism
    work_expr = "double(sum(degree)) * count(shard)"
    max_splits_expr = (
        f"{parallelism} * ceil({work_expr} / {parallelism * MAX_WORK_PER_LANE})"
    )
    block_stats = vertices.groupBy("block").agg(
        F.expr("min(number) AS first"),
        F.expr("sum(degree) AS load"),
        F.expr("int(log2(count(*))) AS scale"),
        F.expr(
            f"int(least(ceil({work_expr} / {MIN_WORK_PER_LANE}), {max_splits_expr})) AS lanes"
        ),
    )
    block_stats, metrics = run_with_metrics(
        end_round,
        block_stats.filter("lanes > 0"),
        small=F.expr("coalesce(sum(if(lanes = 1, load, 0)), 0)"),
        lanes=F.expr("coalesce(sum(if(lanes > 1, lanes, 0)), 0)"),
        widest=F.expr("coalesce(max(lanes), 0)"),
    )
    num_batches = metrics["small"] // ARCS_PER_LOT + 1
    # A batch needs as many searches as its largest block, so group blocks of similar size.
    batch_expr = f"if(lanes > 1, first, -1 - scale * {num_batches}L - pmod(xxhash64(block), {num_batches})) AS lot"
    batched_vertices = lookup(
        vertices,
        block_stats.selectExpr("block", "first", "lanes", batch_expr),
        ["block"],
        "inner",
    )
    vertex_rows = batched_vertices.selectExpr(
        *("lot", "lanes", "xxhash64(id) AS key"),
        f"""struct(number, first, degree, mass, double(weight) AS weight, xxhash64(id) AS hash,
            coalesce(shard % {brandes.REPLICATE_SLOTS}, -1) AS replicate) AS vertex""",
    )
    tails = batched_vertices["block", "id", "lot", "lanes", "number"]
    heads = vertices.selectExpr("block", "id", "number AS head")
    edge_rows = lookup(edges, tails, {"block": "block", "source": "id"}, "inner")
    edge_rows = lookup(
        edge_rows, heads, {"block": "block", "target": "id"}, "inner"
    ).selectExpr(
        "lot",
        "lanes",
        "xxhash64(source, target) AS key",
        "struct(number AS tail, head) AS edge",
    )
    packed_rows = _pack_batches(
        edge_rows.unionByName(vertex_rows, allowMissingColumns=True)
    )

    num_partitions = min(
        num_batches + metrics["lanes"],
        max(metrics["widest"], num_batches, 4 * parallelism),
    )
    partitioned = (
        packed_rows.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .selectExpr(
            "*", f"int(pmod(bigint(hash(lot)) + lane, {num_partitions})) AS task"
        )
        .repartitionById(num_partitions, "task")
    )
    schema = "number LONG, replicate LONG, dependency DOUBLE"
    return partitioned.groupBy("task", "lot", "lane").applyInArrow(
        path_counts.search_blocks, schema
    )


def graph_dependencies(edges: DataFrame, count: int) -> DataFrame:
    """Return the total ``dependency`` per ``id`` for small graphs keyed by the ``graph`` column.

    ``count`` is the total number of edges. Graphs with a similar ``edge_count`` share a batch.
    """
    spark = edges.sparkSession
    num_batches = 2 * count // ARCS_PER_LOT + 1
    batched_edges = edges.selectExpr(
        *("graph", "source", "target"),
        "int(log2(edge_count)) AS scale",
        f"int(pmod(xxhash64(graph), {num_batches})) AS lot",
    )
    num_partitions = min(
        num_batches,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    grouped = batched_edges.repartitionById(num_partitions, "lot").groupBy(
        "lot", "scale"
    )
    return grouped.applyInArrow(
        path_counts.search_graphs, "id STRING, dependency DOUBLE"
    )


def _pack_batches(rows: DataFrame) -> DataFrame:
    """Pack each batch into a few rows, with one array column per ``vertex`` and ``edge`` field."""
    bucket = F.expr(f"if(lanes > 1, pmod(key, {PARCELS_PER_LOT}), 0)")
    struct_cols = ["vertex", "edge"]
    collected = rows.groupBy("lot", "lanes", bucket).agg(
        *(F.collect_list(c).alias(c) for c in struct_cols)
    )
    array_cols = [
        f"{c}.{field}" for c in struct_cols for field in rows.schema[c].dataType.names
    ]
    return collected.select("lot", "lanes", *array_cols)
