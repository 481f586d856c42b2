"""End-to-end network job: select playlists, read tracks, compute graph metrics and export them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.graph.model import Graph, degree_table, graph_summary
from tallyweave.operators.dedup import dedup_first
from tallyweave.operators.joins import broadcast_if_small, lookup, prefilter_by_keys
from tallyweave.operators.ranking import top_k
from tallyweave.plans.music.artists import artist_directory
from tallyweave.plans.music.downloads import report_failed_downloads
from tallyweave.plans.music.network import (
    HIP_HOP,
    NetworkSettings,
    artist_graph,
    chart_tables,
    export_graphml,
)
from tallyweave.plans.music.playlists import CRAWL_KEYS, run_selection
from tallyweave.plans.music.structure import (
    TOP_CONNECTORS,
    rank_by_betweenness,
    centrality_table,
)
from tallyweave.plans.music.tracks import (
    ARRIVAL_ORDER,
    collaboration_tracks,
    explode_named_credits,
)
from tallyweave.plans.report import Report
from tallyweave.sources.crawl_blocks import (
    CRAWL_BLOCK_BITS,
    CrawlRange,
    compute_covering_ranges,
    filter_by_crawl_ranges,
    with_crawl_block,
    write_by_crawl,
)
from tallyweave.sources.csv_files import read_csv, write_csv, write_csv_tables
from tallyweave.sources.files import exists
from tallyweave.sources.landed import report_unattributed
from tallyweave.sources.outputs import write_table
from tallyweave.sources.responses import DOWNLOAD_KEYS, project_pages
from tallyweave.sources.tables import read_table, table_path
from tallyweave.workspace import (
    checkpoint,
    run_with_metrics,
    new_staging_path,
    run_concurrently,
    stage,
)

log = logging.getLogger(__name__)

TOP_ARTISTS = 10

_CRAWL_COLUMNS = {
    "collaboration_tracks": "track_id track_name artist_ids artist_names",
    "centrality": "artist_id artist_name betweenness degree weighted_degree genres",
    "edges": "source target weight",
}


@dataclass(frozen=True)
class Crawls:
    """The raw tables fetched by the collector, with the schemas defined in ``sources.tables``."""

    curated_playlists: DataFrame
    playlist_lookups: DataFrame
    search_responses: DataFrame
    playlist_pages: DataFrame
    artist_batches: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
    ) -> Crawls:
        """Read the five crawl tables from ``data_dir``. Pass ``read_landed`` to read JSON Lines."""
        read_tasks = (
            partial(reader, spark, data_dir, field.name) for field in fields(cls)
        )
        return cls(*run_concurrently(spark, *read_tasks))

    def only(self, ranges: Sequence[CrawlRange]) -> Crawls:
        """Filter to the given crawl ranges. Artist details are shared, so they are not filtered."""
        tables = {
            name: table
            for name, table in vars(self).items()
            if "crawl_id" in table.columns
        }
        return replace(
            self,
            **{
                name: filter_by_crawl_ranges(table, ranges)
                for name, table in tables.items()
            },
        )

    def archive(self, data_dir: str) -> None:
        """Write the tables to a new data directory in a layout that supports pruning by crawl."""
        spark = self.playlist_pages.sparkSession
        if any(exists(spark, table_path(data_dir, name)) for name in vars(self)):
            raise FileExistsError(f"{data_dir} already holds crawl tables")
        for name, table in vars(self).items():
            writer = write_by_crawl if "crawl_id" in table.columns else write_table
            writer(table, table_path(data_dir, name))


def run_network_job(
    crawls: Crawls,
    output_dir: str,
    settings: NetworkSettings = HIP_HOP,
    charts: bool = False,
) -> Report:
    """Build one graph from the selected playlists of all crawls and write it to ``output_dir``.

    Writes the CSV tables ``collaboration_tracks``, ``centrality`` (by descending betweenness),
    ``edges``, ``network_summary``, ``run_totals``, ``top_by_betweenness``, ``betweenness_chart``
    and ``top_by_degree``. Setting ``charts`` adds ``degree_histogram``, ``leaderboards`` and
    ``plot_nodes``. Also writes ``network.graphml``, the ``selection`` table and the reject tables
    for skipped records, and logs the run totals.
    """
    selection, tracks = read_selected_tracks(crawls, output_dir)
    graph = artist_graph(
        tracks, artist_directory(crawls.artist_batches), settings
    ).staged()

    def build_run_tables() -> dict[str, DataFrame]:
        totals = checkpoint(_run_totals(selection, tracks, graph))
        log.info("run totals: %s", totals.first().asDict())
        return {"run_totals": totals}

    def build_edge_tables() -> dict[str, DataFrame]:
        return {
            "collaboration_tracks": collaboration_tracks(tracks),
            "edges": graph.edges,
            "network_summary": graph_summary(graph).drop("top_id"),
        }

    def build_degree_tables() -> dict[str, DataFrame]:
        degrees = degree_table(graph)
        top_artists = top_k(degrees, [F.desc("degree"), "id"], TOP_ARTISTS).selectExpr(
            "position", "id AS artist_id", "artist_name", "degree", "degree_centrality"
        )
        return {
            "top_by_degree": top_artists,
            **(chart_tables(degrees) if charts else {}),
        }

    def build_centrality_tables() -> dict[str, DataFrame]:
        centrality = checkpoint(centrality_table(graph))
        return {
            "centrality": centrality.orderBy(F.desc("betweenness"), "artist_id"),
            "top_by_betweenness": rank_by_betweenness(centrality, TOP_ARTISTS),
            "betweenness_chart": rank_by_betweenness(centrality, TOP_CONNECTORS),
        }

    def build_and_write(builder: Callable[[], dict[str, DataFrame]]) -> Report:
        tables = builder()
        return Report(tables, write_csv_tables(tables, output_dir))

    builders = (
        build_centrality_tables,
        build_degree_tables,
        build_edge_tables,
        build_run_tables,
    )
    graphml_path, *reports = run_concurrently(
        tracks.sparkSession,
        lambda: export_graphml(graph, f"{output_dir}/network.graphml"),
        *(partial(build_and_write, builder) for builder in builders),
    )
    return reduce(Report.merged, reports, Report({}, {"graphml": graphml_path}))


def run_crawl_networks(
    crawls: Crawls, output_dir: str, settings: NetworkSettings = HIP_HOP
) -> Report:
    """Build a separate network for each crawl, processing all crawls in a single pass.

    ``collaboration_tracks``, ``centrality`` and ``edges`` are written as CSV, partitioned by
    ``crawl_block`` and sorted by ``crawl_id``, so ``read_crawl`` only has to scan one partition.
    """
    _, tracks = read_selected_tracks(crawls, output_dir, CRAWL_KEYS)
    graph = artist_graph(
        tracks, artist_directory(crawls.artist_batches), settings, CRAWL_KEYS
    ).staged()
    tables = {
        "collaboration_tracks": collaboration_tracks(tracks, CRAWL_KEYS),
        "centrality": checkpoint(centrality_table(graph)),
        "edges": graph.edges,
    }
    secondary_sort = {"centrality": [F.desc("betweenness"), "artist_id"]}

    def write_partitioned(name: str) -> str:
        df = with_crawl_block(
            tables[name].select(*CRAWL_KEYS, *_CRAWL_COLUMNS[name].split())
        )
        sorted_df = df.orderBy(
            "crawl_block", *CRAWL_KEYS, *secondary_sort.get(name, [])
        )
        return write_csv(
            sorted_df, f"{output_dir}/{name}", partition_by=["crawl_block"]
        )

    paths = run_concurrently(
        tracks.sparkSession, *(partial(write_partitioned, name) for name in tables)
    )
    return Report(tables, dict(zip(tables, paths)))


def read_crawl(spark: SparkSession, table_path: str, crawl_id: int) -> DataFrame:
    """Read one crawl's rows from a ``run_crawl_networks`` table as strings. May return no rows."""
    partition_dir = f"{table_path}/crawl_block={crawl_id >> CRAWL_BLOCK_BITS}"
    if exists(spark, table_path) and not exists(spark, partition_dir):
        columns = [
            *CRAWL_KEYS,
            *_CRAWL_COLUMNS[table_path.rstrip("/").rpartition("/")[2]].split(),
        ]
        return spark.createDataFrame(
            [], ", ".join(f"{name} STRING" for name in columns)
        )
    partition_df = read_csv(spark, partition_dir, markers=(), checked=False)
    return partition_df.filter(F.col("crawl_id") == str(crawl_id))


def collaboration_network_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the network job over all crawls together and return its centrality table."""
    output_dir = output_dir or new_staging_path(spark, "network")
    return run_network_job(Crawls.read(spark, data_dir), output_dir).tables[
        "centrality"
    ]


def crawl_network_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the network job per crawl and return the combined centrality table."""
    output_dir = output_dir or new_staging_path(spark, "crawl-networks")
    return run_crawl_networks(Crawls.read(spark, data_dir), output_dir).tables[
        "centrality"
    ]


def network_run_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the network job and return its five totals and the top 20 artists by betweenness."""
    output_dir = output_dir or new_staging_path(spark, "network")
    tables = run_network_job(Crawls.read(spark, data_dir), output_dir).tables
    columns = tables["run_totals"].columns
    stack_args = ", ".join(
        f"{n}, '{name}', string(NULL), {name}" for n, name in enumerate(columns, 1)
    )
    totals = tables["run_totals"].selectExpr(
        "'totals'", f"stack({len(columns)}, {stack_args})"
    )
    connectors = tables["betweenness_chart"].selectExpr(
        "'connectors'", "position", "artist_name", "artist_id", "betweenness"
    )
    return totals.union(connectors).toDF(
        "section", "position", "label", "artist_id", "value"
    )


def read_selected_tracks(
    crawls: Crawls, output_dir: str, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the selected playlists and their tracks, deduplicated in selection order.

    Skipped records are reported in ``output_dir``. Crawls with no selected playlists are pruned
    from the scans, and items of unselected playlists are never shuffled. Items are read once,
    after a separate scan for page errors. If the selection is small enough to broadcast, each task
    shuffles only its first occurrence of a track.
    """
    report_unattributed(vars(crawls), output_dir)
    selection = run_selection(
        crawls.curated_playlists,
        crawls.playlist_lookups,
        crawls.search_responses,
        output_dir,
    )
    positions, crawl_id_bounds = run_with_metrics(
        checkpoint,
        selection.groupBy(*DOWNLOAD_KEYS).agg(F.min("position").alias("position")),
        low=F.min("crawl_id"),
        high=F.max("crawl_id"),
    )
    pages = filter_by_crawl_ranges(
        crawls.playlist_pages, compute_covering_ranges(positions, **crawl_id_bounds)
    )
    errors = pages.filter("error_text IS NOT NULL").selectExpr(
        *DOWNLOAD_KEYS, "true AS failed"
    )
    downloads = broadcast_if_small(
        lookup(positions, errors.distinct(), DOWNLOAD_KEYS), DOWNLOAD_KEYS
    )
    tracks_and_failures = stage(
        _aggregate_tracks_and_failures(pages_of(pages, downloads), by)
    )
    report_failed_downloads(
        tracks_and_failures.filter("lost IS NOT NULL").select("lost.*"), output_dir
    )
    return selection, tracks_and_failures.filter("lost IS NULL").drop("lost")


def pages_of(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Inner-join ``pages`` to ``downloads``, which must be unique on ``DOWNLOAD_KEYS``."""
    return lookup(
        prefilter_by_keys(pages, downloads, DOWNLOAD_KEYS),
        downloads,
        DOWNLOAD_KEYS,
        "inner",
    )


def _aggregate_tracks_and_failures(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate tracks and the pages of failed downloads in a single aggregation.

    Keeps each track's first occurrence. Pages flagged ``failed`` are returned in ``lost``.
    """
    track_cols = ["track_name", "artists"]
    page_order = ["crawl_id", "position", "page_no"]
    projected = project_pages(
        pages, track_cols, [*page_order, "playlist_id", "error_text", "failed"]
    )
    page_fields = "crawl_id, playlist_id, response_id, error_text, coalesce(array_size(tracks), 0) AS size"
    items = projected.selectExpr(
        "*", f"if(failed, struct({page_fields}), NULL) AS lost"
    ).selectExpr(
        "* EXCEPT (tracks)",
        "posexplode_outer(if(failed, NULL, tracks)) AS (item_pos, track)",
    )
    tracks_and_failures = items.select("*", "track.*").filter(
        "failed OR track_id != ''"
    )
    return dedup_first(
        tracks_and_failures,
        [*by, "track_id", "lost"],
        [*page_order, *ARRIVAL_ORDER],
        track_cols,
    )


def _run_totals(selection: DataFrame, tracks: DataFrame, graph: Graph) -> DataFrame:
    tables = {
        "playlists": selection,
        "named_artists": explode_named_credits(tracks).select("id", "name").distinct(),
        "collaboration_tracks": collaboration_tracks(tracks),
        "vertices": graph.vertices,
        "edges": graph.edges,
    }
    tagged_dfs = (df.select(F.lit(name).alias("kind")) for name, df in tables.items())
    count_exprs = (F.count_if(F.col("kind") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).agg(*count_exprs)
