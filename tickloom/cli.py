"""Command-line interface to run the live job, a backfill, an incremental load, the archive or a named query."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom.deployment import DeploymentConfig
from tickloom.jobs.backfill import Backfill
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.session import build_session
from tickloom.sources import schemas
from tickloom.streaming.archive import TickArchive
from tickloom.streaming.runtime import StreamRun, await_all


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(f"tickloom {args.command}"), args)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the tick and dictionary logs to produce bars, the daily report and alerts."""
    job = DeploymentConfig.load(args.settings).market_job(spark)
    if args.follow_every is None:
        job.catch_up(spark)
    else:
        await_all(*job.start(spark, args.follow_every))


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the tick log into a typed archive and quarantine invalid messages."""
    config = DeploymentConfig.load(args.settings)
    archive = TickArchive(f"{args.output}/ticks", f"{args.output}/quarantine")
    run = StreamRun(f"{config.checkpoint}/archive", args.follow_every)
    await_all(archive.start(config.log("ticks").stream(spark), run))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess the selected trading days, or all days in the logs, in one batch run."""
    config = DeploymentConfig.load(args.settings)
    backfill = Backfill(spark, args.output, config.report_table(spark), config.settings)
    backfill.run(
        config.log("ticks").read(spark), config.log("dictionary").read(spark), args.days
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of typed ticks into the stored bars and update the report."""
    config = DeploymentConfig.load(args.settings)
    refresh = IncrementalRefresh(
        spark, args.output, config.report_table(spark), config.settings
    )
    ticks = spark.read.schema(schemas.TICKS).parquet(args.ticks)
    refresh.load(
        args.load_id,
        ticks,
        spark.read.schema(schemas.CONTRACT_CHANGES).parquet(args.changes),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a market data folder."""
    result = args.query(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"tickloom.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"tickloom.plans has no query {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    live = add_command("live", _run_live)
    archive = add_command("archive", _run_archive)
    backfill = add_command("backfill", _run_backfill)
    load = add_command("load", _run_load)
    for job_parser in (live, archive, backfill, load):
        job_parser.add_argument("settings", help="the deployment's TOML file")
    for job_parser in (live, archive):
        job_parser.add_argument(
            "--follow-every",
            type=int,
            metavar="SECONDS",
            help="keep running after catching up",
        )
    for job_parser in (archive, backfill, load):
        job_parser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
    backfill.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="replace only these trading days",
    )
    load.add_argument(
        "--load-id", required=True, help="a name by which a repeated load is recognised"
    )
    load.add_argument("--ticks", required=True, help="Parquet ticks to fold in")
    load.add_argument(
        "--changes", required=True, help="the Parquet dictionary changelog"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "query", type=_resolve_query, help="for example reports.daily_report"
    )
    query.add_argument("data_dir", help="a folder of market tables")
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result; by default, show its first rows",
    )
    return parser
