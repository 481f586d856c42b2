"""Betweenness centrality: how often a vertex lies on the shortest paths between others.

The graph is first split at its cut vertices into blocks (biconnected components). Pairs separated
by a cut vertex are counted in closed form. Each block is then searched independently, with every
vertex weighted by its *mass*, the number of vertices it represents (Puzis et al., 2012). Bridges
and cliques need no search.

For a block within the size limit, the sources are distributed across tasks, which return only
their totals. A larger block has its arcs partitioned once, with each hub's arcs spread over several
partitions. A level-synchronous, multi-source BFS then shuffles only the frontier between
partitions. Pass a staged graph, as it is read several times.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyweave.graph import brandes
from tallyweave.graph.blocks import split_into_blocks
from tallyweave.graph.brandes import REPLICATE_SLOTS, SOURCES_PER_SHARD
from tallyweave.graph.lots import block_dependencies, graph_dependencies
from tallyweave.graph.model import Graph
from tallyweave.graph.rounds import end_round, tune_for_iterations
from tallyweave.graph.sweeps import PartitionedArcs
from tallyweave.operators.joins import lookup
from tallyweave.operators.ranking import number_rows
from tallyweave.workspace import run_with_metrics, get_shuffle_partitions, stage

MAX_UNSPLIT_ARCS = 8_192
# Arc limit per task. Larger blocks are split into partitions of at most ``ARCS_PER_CUT_PART``.
MAX_ARCS_PER_PART = 8_000_000
ARCS_PER_CUT_PART = 100_000
# Partitions are kept large enough for any two to have about this many arcs between them.
ARCS_BETWEEN_PARTS = 1024
# Caps the sources per sweep: a partition's arcs times sources (8 bytes each) stays below this.
CELLS_PER_PART = 1 << 25

FIRST_SAMPLE = 2048
REPLICATES = REPLICATE_SLOTS - 1
STANDARD_ERRORS = 4

_HUBS_PER_PART = 4
_SHARDS_PER_LOT = 16
_SHARDS_WORTH_A_LANE = 4
# Decimal addition is order-independent, so reruns produce identical results.
_TOTAL_DEPENDENCY = "double(sum(CAST(dependency AS DECIMAL(38, 16)))) AS dependency"


def with_betweenness(graph: Graph, normalized: bool = True) -> Graph:
    """Return the graph with each vertex's exact ``betweenness``, ignoring weights.

    Betweenness sums, over pairs of other vertices, the fraction of their shortest paths that pass
    through the vertex. ``normalized`` divides by the number of such pairs, connected or not.

    For grouped graphs, groups with up to ``MAX_UNSPLIT_ARCS`` arcs skip block decomposition, which
    reduces their cost from dozens of shuffles to one.
    """
    if not graph.by:
        return _attach_betweenness(
            graph, _BlockSearch(graph).exact_shares(), normalized
        )
    is_small = f"2 * edge_count <= {min(MAX_UNSPLIT_ARCS, MAX_ARCS_PER_PART)}"
    edge_counts, metrics = run_with_metrics(
        stage,
        graph.edges.groupBy(*graph.by).agg(F.count("*").alias("edge_count")),
        small=F.expr(f"coalesce(sum(if({is_small}, edge_count, 0)), 0)"),
        large=F.expr(f"count_if(NOT {is_small})"),
    )
    edges = lookup(graph.edges, edge_counts, graph.by)
    graph_key = F.to_json(F.struct(*graph.by)).alias("graph")
    small_graphs = edges.filter(is_small).select(
        graph_key, "edge_count", *_composite_endpoints(graph)
    )
    contributions = graph_dependencies(small_graphs, metrics["small"])
    if metrics["large"]:
        large_graphs = replace(graph, edges=stage(edges.filter(f"NOT {is_small}")))
        contributions = contributions.union(_BlockSearch(large_graphs).exact_shares())
    return _attach_betweenness(graph, contributions, normalized)


def with_estimated_betweenness(
    graph: Graph,
    sources: int = FIRST_SAMPLE,
    absolute: float = 0.01,
    relative: float = 0.1,
) -> Graph:
    """Return the graph with normalized ``betweenness`` estimated from a sample of sources.

    Pairs separated by cut vertices and blocks of at most ``sources`` vertices are computed exactly.
    In a larger block, about that many vertices are sampled by hash, with probability proportional
    to mass (Brandes and Pich, 2007). The sample is split into ``REPLICATES`` groups, whose variance
    gives a standard error. The sample size doubles until ``STANDARD_ERRORS`` standard errors are
    within the ``absolute`` plus ``relative`` tolerance for every vertex, and within the
    ``relative`` tolerance for each block's sum.
    """
    if graph.by:
        raise ValueError("this measure takes a single graph")
    search = _BlockSearch(graph)
    n = graph.vertices.count()
    while True:
        estimates = search.dependencies(sources)
        imprecise_ids = _find_imprecise_keys(
            estimates, "id", absolute * (n - 1) * (n - 2), relative
        )
        if imprecise_ids.union(
            _find_imprecise_keys(estimates, "block", 0, relative)
        ).isEmpty():
            return _attach_betweenness(graph, search.shares(estimates), normalized=True)
        sources *= 2


class _BlockSearch:
    """Splits a graph into blocks, sizes their partitions and computes their dependencies.

    Vertex ids are shuffled in dozens of iterations, so within the blocks ``id`` holds only the
    vertex's rank. The original id is kept in ``name``.
    """

    def __init__(self, graph: Graph) -> None:
        spark = graph.edges.sparkSession
        edge_count = graph.edges.count()
        edges = tune_for_iterations(
            graph.edges.select(_composite_endpoints(graph)), edge_count
        )
        id_ranks = number_rows(Graph(edges, edges).endpoints(), ["id"], "rank")
        ranked_edges = Graph(id_ranks, edges).edges_with(id_ranks, "rank")[
            "source_rank", "target_rank"
        ]
        blocks = split_into_blocks(end_round(ranked_edges.toDF("source", "target")))
        named_vertices = lookup(blocks.vertices, id_ranks.toDF("name", "id"), ["id"])
        self.blocks = replace(blocks, vertices=end_round(named_vertices))
        self._cores = spark.sparkContext.defaultParallelism
        self._most_tasks = max(get_shuffle_partitions(spark), self._cores)
        min_arcs = math.isqrt(2 * edge_count * ARCS_BETWEEN_PARTS)
        self._most_arcs = min(ARCS_PER_CUT_PART, MAX_ARCS_PER_PART)
        self._capacity = min(
            max(2 * edge_count // self._cores, min_arcs) + 1, self._most_arcs
        )

    def exact_shares(self) -> DataFrame:
        """Compute ``shares`` using every vertex as a source."""
        return self.shares(self.dependencies(math.inf))

    def shares(self, dependencies: DataFrame) -> DataFrame:
        """Return ``id, dependency`` rows summing to each vertex's ordered-pair betweenness."""
        # A vertex separates everything reached through one of its blocks from all other vertices.
        vertices = self.blocks.vertices
        cross_block = vertices.selectExpr(
            "name", "double(component_size - mass) * (mass - 1)"
        )
        totals = dependencies.groupBy("block", "id").agg(F.expr(_TOTAL_DEPENDENCY))
        within_block = totals.join(vertices, ["block", "id"]).selectExpr(
            "name AS id", "dependency"
        )
        return within_block.union(cross_block)

    def dependencies(self, sample_size: float) -> DataFrame:
        """Compute the ``dependency`` per ``block``, vertex ``id`` and source ``replicate``."""
        vertices, metrics = run_with_metrics(
            end_round,
            self._planned(sample_size),
            whole=F.expr("count_if(parts = 1)"),
            shared=_workload_stats("parts > 1"),
        )
        totals = vertices.limit(0).selectExpr(
            "number", "0L AS replicate", "0D AS dependency"
        )
        if metrics["whole"]:
            unpartitioned = vertices.filter("parts = 1")
            totals = _merge_dependencies(
                totals, block_dependencies(unpartitioned, self.blocks.edges)
            )
        if num_shards := metrics["shared"].turns:
            partitioned = vertices.filter("parts > 1")
            num_tasks = metrics["shared"].parts
            lanes, shards_per_sweep = self._lanes(num_tasks, metrics["shared"])
            with self._parts(partitioned, num_tasks, lanes) as arcs:
                for sweep in range(math.ceil(num_shards / shards_per_sweep)):
                    messages = arcs.sweep(
                        _start(
                            partitioned.filter(f"turn div {shards_per_sweep} = {sweep}")
                        )
                    )
                    totals = end_round(
                        _merge_dependencies(totals, _extract_dependencies(messages))
                    )
        return end_round(totals.join(vertices["number", "block", "id"], "number"))

    def _planned(self, sample_size: float) -> DataFrame:
        """Assign a unique ``number``, partitions and source shards to the vertices to search.

        A vertex is replicated to ``copies`` consecutive partitions starting at ``home``. A source
        has a ``weight``, a ``shard`` and that shard's position in the schedule, ``turn``.
        Replicate 0 holds the sources sampled with probability 1.
        """
        vertices = self.blocks.vertices
        # A block without hubs may need many BFS levels, so use the maximum partition size.
        capacity_expr = (
            f"if(max(degree) > log2(count(*)), {self._capacity}, {self._most_arcs})"
        )
        partitions_expr = f"if(sum(degree) > {MAX_ARCS_PER_PART}, ceil(sum(degree) / {capacity_expr}), 1)"
        block_sizes = vertices.groupBy("block").agg(
            F.expr("count(*) AS size"),
            F.expr("sum(degree) AS arcs"),
            F.expr(f"int({partitions_expr}) AS parts"),
        )
        non_cliques = lookup(
            vertices,
            block_sizes.filter("arcs < size * (size - 1D)"),
            ["block"],
            "inner",
        )
        assignments = non_cliques.withColumn(
            "sources", F.lit(float(sample_size))
        ).selectExpr(
            *("block", "id", "mass", "degree", "size", "arcs", "parts"),
            "pmod(hash(name), parts) AS home",
            f"least(ceil({_HUBS_PER_PART} * degree / {self._capacity}), parts) AS copies",
            "if(size > sources, least(sources * mass / component_size, 1), 1) AS chance",
            "shiftrightunsigned(xxhash64(name), 11) / pow(2, 53) < chance AS drawn",
            f"if(size > sources, {REPLICATE_SLOTS}, 1) AS replicates",
            f"if(chance < 1, 1 + pmod(hash(1, name), {REPLICATES}), 0) AS replicate",
            f"ceil(least(size, sources) / replicates / {_SHARDS_PER_LOT * SOURCES_PER_SHARD}) lots",
            "if(drawn, pmod(xxhash64(2, name), lots), hash(id)) AS lot",
        )
        rank_expr = "row_number() OVER (PARTITION BY block, drawn, replicate, lot ORDER BY id) - 1"
        sharded = assignments.selectExpr(
            "*", f"lot + lots * (({rank_expr}) div {SOURCES_PER_SHARD}) AS nth"
        )
        return sharded.selectExpr(
            *(
                "block",
                "id",
                "mass",
                "degree",
                "size",
                "arcs",
                "parts",
                "home",
                "copies",
            ),
            "monotonically_increasing_id() AS number",
            "mass / chance AS weight",
            f"if(drawn, nth * {REPLICATE_SLOTS} + replicate, NULL) AS shard",
            "if(drawn, nth * replicates + replicate, NULL) AS turn",
        )

    def _lanes(self, num_tasks: int, workload: Row) -> tuple[int, int]:
        """Return the lane count and shards per sweep. Lanes spread the sources over idle cores."""
        shards_per_lane = max(
            CELLS_PER_PART // (workload.largest * SOURCES_PER_SHARD), 1
        )
        desired_lanes = math.ceil(
            workload.turns / min(shards_per_lane, _SHARDS_WORTH_A_LANE)
        )
        lanes = max(min(self._cores // num_tasks, desired_lanes), 1)
        return lanes, lanes * shards_per_lane

    def _parts(self, vertices: DataFrame, count: int, lanes: int) -> PartitionedArcs:
        heads = vertices.selectExpr("block", "id", "number AS head", "home", "copies")
        arcs = lookup(
            self.blocks.arcs(), vertices, ["block", "id"], "inner"
        ).selectExpr(
            *("block", "neighbour", "parts", "mass", "degree"),
            "int((home + pmod(hash(id, neighbour), copies)) % parts) AS part",
            "number AS tail",
            "xxhash64(id) AS hash",
        )
        routed_arcs = lookup(arcs, heads, {"block": "block", "neighbour": "id"}).drop(
            "neighbour"
        )
        return PartitionedArcs(routed_arcs, min(count, self._most_tasks), lanes)


def _workload_stats(condition: str) -> Column:
    """Aggregate the partition count, largest partition and schedule length of matching blocks."""
    return F.expr(f"""struct(
        bigint(rint(sum(if({condition}, parts / size, 0)))) AS parts,
        max(if({condition}, arcs div parts, 0)) AS largest,
        max(if({condition}, turn + 1, 0)) AS turns)""")


def _start(vertices: DataFrame) -> DataFrame:
    """Build the initial messages per partition and shard: unit path counts and source weights."""
    shards = (
        vertices.filter("shard IS NOT NULL")
        .groupBy("block", "parts", "shard")
        .agg(F.expr("sort_array(collect_list(struct(id, number, weight))) AS sources"))
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    )
    messages = shards.selectExpr(
        "*", f"explode(array({brandes.SENT}, {brandes.WEIGHTS})) AS kind"
    )
    return messages.selectExpr(
        *("block", "part", "shard", "kind"),
        "0 AS origin",
        "sources.number AS vertices",
        "transform(sources, (each, slot) -> shiftleft(1L, slot)) AS masks",
        f"transform(sources, each -> if(kind = {brandes.SENT}, 1, each.weight)) AS values",
    )


def _extract_dependencies(messages: DataFrame) -> DataFrame:
    exploded = messages.selectExpr(
        "shard", "inline(arrays_zip(vertices, values))"
    ).filter("values > 0")
    return exploded.selectExpr("vertices", f"shard % {REPLICATE_SLOTS}", "values")


def _merge_dependencies(totals: DataFrame, increments: DataFrame) -> DataFrame:
    return (
        totals.union(increments)
        .groupBy("number", "replicate")
        .agg(F.expr(_TOTAL_DEPENDENCY))
    )


def _composite_id(graph: Graph, column: str) -> Column:
    """Combine a vertex id with its group key so that grouped graphs can be searched as one."""
    return (
        F.to_json(F.struct(*graph.by, F.col(column).alias("id")))
        if graph.by
        else F.col(column)
    )


def _composite_endpoints(graph: Graph) -> list[Column]:
    return [
        _composite_id(graph, endpoint).alias(endpoint)
        for endpoint in ("source", "target")
    ]


def _attach_betweenness(
    graph: Graph, contributions: DataFrame, normalized: bool
) -> Graph:
    totals = contributions.groupBy(F.col("id").alias("joint_id")).agg(
        F.expr(_TOTAL_DEPENDENCY)
    )
    vertices = graph.with_vertex_count().vertices
    joined = vertices.join(
        totals, _composite_id(graph, "id") == F.col("joint_id"), "left"
    )
    raw_score = F.zeroifnull("dependency")
    pair_count = F.expr("greatest((vertex_count - 1D) * (vertex_count - 2D), 1D)")
    score = F.least(raw_score / pair_count, F.lit(1.0)) if normalized else raw_score / 2
    scored = joined.withColumn("betweenness", score).drop(
        "joint_id", "dependency", "vertex_count"
    )
    return replace(graph, vertices=scored)


def _find_imprecise_keys(
    dependencies: DataFrame, key: str, absolute: float, relative: float
) -> DataFrame:
    """Return the keys whose estimated sums exceed the error tolerance.

    Replicate 0 holds the sources sampled with probability 1, so it is excluded from the variance.
    """
    replicates = dependencies.groupBy(key, "replicate").agg(F.expr(_TOTAL_DEPENDENCY))
    sampled = F.expr("if(replicate > 0, dependency, 0)")
    variance = (REPLICATES * F.sum(sampled * sampled) - F.pow(F.sum(sampled), 2)) / (
        REPLICATES - 1
    )
    max_stderr = (absolute + relative * F.sum("dependency")) / STANDARD_ERRORS
    return (
        replicates.groupBy(key)
        .agg((variance > max_stderr * max_stderr).alias("rough"))
        .filter("rough")
    )
