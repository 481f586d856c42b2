"""Command-line interface for ``python -m tallyweave``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyweave.catalog import all_queries, writes_output
from tallyweave.operators.columns import MissingColumnsError
from tallyweave.plans.music.artists import HIP_HOP_KEYWORDS
from tallyweave.plans.music.network import NetworkSettings
from tallyweave.plans.music.network_job import (
    Crawls,
    run_crawl_networks,
    run_network_job,
)
from tallyweave.plans.workplace.study import METHODS, StudySettings, run_workplace_study
from tallyweave.session import build_session
from tallyweave.sources.csv_blocks import MalformedCsvError
from tallyweave.sources.landed import read_landed
from tallyweave.sources.outputs import write_table
from tallyweave.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyweave").setLevel(logging.INFO)
    try:
        for df in args.run(build_session(args.master), args):
            df.show(truncate=40)
    except (MissingColumnsError, MalformedCsvError, FileExistsError) as error:
        parser.exit(1, f"error: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"error: {error.getMessageParameters()['path']} does not exist\n"
        )


def _run_workplace(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    settings = StudySettings(args.cohort, *args.cuts, args.method, dict(args.column))
    paths = args.attrition, args.responses, args.output
    tables = run_workplace_study(spark, *paths, args.charts, settings).tables
    return [tables["written"], tables["findings"]]


def _run_network(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    crawls = Crawls.read(spark, args.data, read_landed if args.json else read_table)
    crawls = crawls.only(args.crawls) if args.crawls else crawls
    keywords = tuple(args.keyword or HIP_HOP_KEYWORDS)
    settings = NetworkSettings(args.min_weight, not args.all_genres, keywords)
    if args.per_crawl:
        return [run_crawl_networks(crawls, args.output, settings).tables["centrality"]]
    tables = run_network_job(crawls, args.output, settings, args.charts).tables
    tables_to_show = (
        "run_totals",
        "network_summary",
        "top_by_betweenness",
        "top_by_degree",
    )
    return [tables[name] for name in tables_to_show]


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    Crawls.read(spark, args.data, read_landed if args.json else read_table).archive(
        args.output
    )
    return []


def _run_query(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    query = all_queries()[args.name]
    result = query(spark, args.data, *([args.output] if writes_output(query) else []))
    return [
        (
            write_table(result, f"{args.output}/{args.name}.parquet")
            if args.output
            else result
        )
    ]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyweave",
        description="Workplace statistics and collaboration networks on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and what each is for")

    workplace = commands.add_parser(
        "workplace", help="run the attrition and association jobs"
    )
    workplace.add_argument(
        "--attrition", required=True, help="HR export: CSV, or a .parquet path"
    )
    workplace.add_argument(
        "--responses", required=True, help="answers: CSV, or a .parquet path"
    )
    workplace.add_argument(
        "--output", required=True, help="folder for the report tables"
    )
    workplace.add_argument(
        "--charts", action="store_true", help="also write the chart tables"
    )
    defaults = StudySettings()
    workplace.add_argument(
        "--cohort", default=defaults.cohort, help="reason for leaving to profile"
    )
    workplace.add_argument(
        "--cuts",
        nargs=2,
        type=float,
        default=(defaults.stress_cut, defaults.satisfaction_cut),
        metavar=("STRESS", "SATISFACTION"),
        help="scores from which each counts as high",
    )
    workplace.add_argument(
        "--method", choices=METHODS, default=defaults.method, help="test statistic"
    )
    workplace.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "HEADING"),
        help="your heading for a column such as stress_level; may be repeated",
    )
    workplace.set_defaults(run=_run_workplace)

    network = commands.add_parser(
        "network", help="build, measure and export the artist graph"
    )
    network.add_argument(
        "--data", required=True, help="folder that holds the five crawl tables"
    )
    network.add_argument(
        "--output", required=True, help="folder for the tables and the GraphML"
    )
    network.add_argument(
        "--json", action="store_true", help="the tables are landed JSON lines"
    )
    network.add_argument(
        "--min-weight", type=int, default=1, help="tracks that an edge needs"
    )
    network.add_argument(
        "--all-genres", action="store_true", help="switch the genre filter off"
    )
    network.add_argument(
        "--keyword", action="append", help="genre text to keep; may be repeated"
    )
    network.add_argument(
        "--crawls",
        nargs=2,
        type=int,
        action="append",
        metavar=("FIRST", "LAST"),
        help="use only this range of crawl ids; may be repeated",
    )
    mode_group = network.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--charts", action="store_true", help="also write the chart tables"
    )
    mode_group.add_argument(
        "--per-crawl", action="store_true", help="build a graph for each crawl"
    )
    network.set_defaults(run=_run_network)

    archive = commands.add_parser("archive", help="lay the crawl tables out by crawl")
    archive.add_argument(
        "--data", required=True, help="folder that holds the five crawl tables"
    )
    archive.add_argument("--output", required=True, help="new data folder")
    archive.add_argument(
        "--json", action="store_true", help="the tables are landed JSON lines"
    )
    archive.set_defaults(run=_run_archive)

    query = commands.add_parser("query", help="run one query and show its first rows")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder that holds the tables")
    query.add_argument(
        "--output", help="folder for the whole result and the query's own files"
    )
    query.set_defaults(run=_run_query)
    return parser
