"""Command-line interface. See ``python -m mimicwatch --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.jobs.alerts import refresh_alerts
from mimicwatch.jobs.collector import Collector
from mimicwatch.jobs.export import DEFAULT_TLP_LABEL, TLP_LABELS, publish_feed
from mimicwatch.operators.scoring import triage_queue
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.plans.registry import JOBS
from mimicwatch.session import build_session
from mimicwatch.settings import Polling
from mimicwatch.sources.brands import read_brands, read_rules
from mimicwatch.sources.landing import stream_lines
from mimicwatch.sources.warehouse import Warehouse
from mimicwatch.streaming.collector import POLL_INTERVAL, start_live_polling
from mimicwatch.streaming.warehouse import Service


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that ``run`` accepts."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run one job on a folder of captured tables."""
    job = JOBS[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.warehouse} if accepts_output_dir else {}
    _write_or_show(job(build_session(), args.data, **job_kwargs), args.result)


def collect(args: argparse.Namespace) -> None:
    """Poll the busiest public CT logs over HTTP and land suspect certificates, until stopped."""
    spark = build_session()
    polling = Polling(
        max_logs=args.logs, backfill=args.backfill, entries_per_cycle=args.entries
    )
    collector = Collector(
        Warehouse(spark, args.warehouse), _watchlist(spark, args), polling
    )
    start_live_polling(collector, every=args.every).awaitTermination()


def load(args: argparse.Namespace) -> None:
    """Stream landing files into raw messages, domains, alerts and the export, until stopped."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    options = (
        {"cleanSource": "archive", "sourceArchiveDir": args.archive}
        if args.archive
        else {}
    )
    lines_df = stream_lines(spark, warehouse.landing, **options)
    service = Service(warehouse, lines_df, lambda: _watchlist(spark, args), args.tlp)
    if args.once:
        service.catch_up()
    else:
        service.run()


def rescore(args: argparse.Namespace) -> None:
    """Refresh the stored alerts against the current watchlist. Stop ``load`` first."""
    spark = build_session()
    print(
        refresh_alerts(Warehouse(spark, args.warehouse), _watchlist(spark, args)).value
    )


def triage(args: argparse.Namespace) -> None:
    """Show the analyst triage queue, most severe first."""
    alerts_df = Warehouse(build_session(), args.warehouse).alerts.read()
    _write_or_show(triage_queue(alerts_df), args.result)


def publish(args: argparse.Namespace) -> None:
    """Export the serious indicators for partners."""
    warehouse = Warehouse(build_session(), args.warehouse)
    publish_feed(warehouse.alerts.read(), args.to or warehouse.partner_export, args.tlp)


def build_parser() -> argparse.ArgumentParser:
    warehouse_args, watchlist_args, result_args, tlp_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument("warehouse", help="root folder of the service's tables")
    watchlist_args.add_argument(
        "--brands", help="JSON watchlist; by default the one in the package"
    )
    watchlist_args.add_argument(
        "--rules", help="JSON object of thresholds, weights or lure words to change"
    )
    result_args.add_argument(
        "--result", help="write all rows to this new folder instead of showing some"
    )
    tlp_args.add_argument(
        "--tlp",
        choices=TLP_LABELS,
        default=DEFAULT_TLP_LABEL,
        help="sharing label of the export",
    )

    parser = argparse.ArgumentParser(prog="mimicwatch")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__.replace("``", "'")
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("jobs", list_jobs)

    command_parser = add_command("run", run, result_args)
    command_parser.add_argument("job", choices=JOBS, metavar="job")
    command_parser.add_argument("data", help="folder of input tables")
    command_parser.add_argument(
        "--warehouse", help="where to keep the tables that the job stores"
    )

    command_parser = add_command("collect", collect, warehouse_args, watchlist_args)
    command_parser.add_argument(
        "--every", default=POLL_INTERVAL, help="time between cycles"
    )
    command_parser.add_argument(
        "--logs", type=int, default=Polling.max_logs, help="logs to follow"
    )
    command_parser.add_argument(
        "--backfill", type=int, default=Polling.backfill, help="for a new log"
    )
    command_parser.add_argument(
        "--entries",
        type=int,
        default=Polling.entries_per_cycle,
        help="per log and cycle",
    )

    command_parser = add_command("load", load, warehouse_args, watchlist_args, tlp_args)
    command_parser.add_argument(
        "--once", action="store_true", help="catch up, then stop"
    )
    command_parser.add_argument(
        "--archive", help="move loaded landing files to this folder"
    )

    add_command("rescore", rescore, warehouse_args, watchlist_args)
    add_command("triage", triage, warehouse_args, result_args)

    command_parser = add_command("publish", publish, warehouse_args, tlp_args)
    command_parser.add_argument(
        "--to", help="export folder; by default partner_export in the warehouse"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mimicwatch").setLevel(logging.INFO)
    args.action(args)


def _watchlist(spark: SparkSession, args: argparse.Namespace) -> Watchlist:
    return Watchlist(read_brands(spark, args.brands), read_rules(spark, args.rules))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
