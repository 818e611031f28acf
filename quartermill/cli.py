"""Command-line interface. Run with ``python -m quartermill`` or ``spark-submit quartermill/__main__.py``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from quartermill.catalog import QUERIES
from quartermill.plans.ingest.run import ingest, ingest_from_web
from quartermill.plans.layers.gold import DEFAULT_PARAMS, ReportParams
from quartermill.plans.layers.refresh import refresh
from quartermill.session import build_session
from quartermill.sources.inputs import read_input
from quartermill.sources.scratch import create_small_dataframe
from quartermill.sources.warehouse import Warehouse
from quartermill.sources.web import HttpClient


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quartermill").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    directories = create_small_dataframe(
        spark, [(url,) for url in args.directory], "url string"
    )
    api_requests = create_small_dataframe(
        spark, args.document, "name string, url string"
    )
    client = HttpClient(args.user_agent, args.connections)
    return ingest_from_web(
        spark,
        args.landing,
        client,
        directories,
        api_requests,
        _get_log_warehouse(spark, args),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = (
        read_input(spark, args.data, name)
        for name in ("listing_pages", "remote_files", "api_responses")
    )
    return ingest(spark, args.landing, *tables, log_to=_get_log_warehouse(spark, args))


def _get_log_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse | None:
    return Warehouse(spark, args.schema, args.tables) if args.tables else None


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    params = ReportParams(
        **{field.name: getattr(args, field.name) for field in fields(ReportParams)}
    )
    return refresh(
        spark, args.landing, args.schema, args.tables, params, args.run_id, args.strict
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartermill")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary, **kwargs)
        cmd.set_defaults(run=handler)
        cmd.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        cmd.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        return cmd

    fetch_cmd = add_command(
        "fetch", _run_fetch, "mirror the sources into the landing folder over HTTP"
    )
    fetch_cmd.add_argument("--landing", required=True, help="the landing folder")
    fetch_cmd.add_argument(
        "--user-agent", required=True, help="who is asking, with a contact address"
    )
    fetch_cmd.add_argument(
        "--directory",
        action="append",
        default=[],
        metavar="URL",
        help="a listing, ending in a slash",
    )
    fetch_cmd.add_argument(
        "--document", action="append", default=[], nargs=2, metavar=("NAME", "URL")
    )
    fetch_cmd.add_argument("--connections", type=int, default=HttpClient.connections)

    ingest_cmd = add_command(
        "ingest", _run_ingest, "mirror already fetched tables into the landing folder"
    )
    ingest_cmd.add_argument("--landing", required=True, help="the landing folder")
    ingest_cmd.add_argument("--data", required=True, help="the folder of input tables")
    for sync_cmd in (fetch_cmd, ingest_cmd):
        sync_cmd.add_argument(
            "--tables",
            help="log every failure to the table ingest_failures below this folder",
        )
        sync_cmd.add_argument(
            "--schema", default="quartermill", help="the catalog schema of that table"
        )

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "rebuild the bronze, silver and gold tables from the landing folder",
    )
    refresh_cmd.add_argument("--landing", required=True, help="the landing folder")
    refresh_cmd.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    refresh_cmd.add_argument(
        "--schema", default="quartermill", help="the catalog schema of the tables"
    )
    refresh_cmd.add_argument(
        "--run-id", help="skip the tables that an earlier start with this id finished"
    )
    refresh_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail, and change no table, if any file is unsound",
    )
    refresh_cmd.add_argument(
        "--first-year", type=int, default=DEFAULT_PARAMS.first_year
    )
    refresh_cmd.add_argument("--last-year", type=int, default=DEFAULT_PARAMS.last_year)
    refresh_cmd.add_argument(
        "--periods",
        nargs="+",
        default=DEFAULT_PARAMS.periods,
        help="the periods of a yearly sum",
    )
    refresh_cmd.add_argument("--series-id", default=DEFAULT_PARAMS.series_id)
    refresh_cmd.add_argument("--period", default=DEFAULT_PARAMS.period)
    refresh_cmd.add_argument("--area-code", default=DEFAULT_PARAMS.area_code)
    refresh_cmd.add_argument(
        "--any-area",
        dest="area_code",
        action="store_const",
        const=None,
        help="ignore area codes",
    )

    summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    help_kwargs = {
        "epilog": "\n".join(["queries:", *summaries]),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query_cmd = add_command(
        "query",
        _run_query,
        "run a named query on a folder of input tables",
        **help_kwargs,
    )
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument("--data", required=True, help="the folder of input tables")
    return parser
