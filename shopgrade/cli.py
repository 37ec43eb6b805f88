"""The command line: run a job, load facts, requests or workbooks, or export a table."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopgrade.jobs import JOBS
from shopgrade.plans.sheets.downloads import import_workbook, load_workbooks
from shopgrade.plans.sheets.request_refresh import refresh_requests
from shopgrade.session import start_session
from shopgrade.sources.exports import load_export, write_export
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.request_sheets import load_requests
from shopgrade.sources.schemas import FEEDS
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = _parser().parse_args(argv)
    if options.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        sys.stdout.write(
            "".join(f"{name}: {summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopgrade").setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or start_session(), options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    if (
        trigger := TriggerConfig(options.files_per_batch, options.every)
    ) != AVAILABLE_NOW:
        job_kwargs["pace"] = trigger
    if options.rerun:
        job_kwargs["rerun"] = options.rerun
    if options.restate:
        job_kwargs["restate"] = True
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise ValueError(f"{options.job} takes no {' or '.join(unsupported)} options")

    if "output_dir" in job_params:
        job(spark, options.input, options.output, **job_kwargs)
    else:
        Outputs(spark, options.output).publish(options.job, job(spark, options.input))
    log.info("%s published to %s", options.job, options.output)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    load_export(outputs, options.feed, options.input, options.format, options.restate)


def _load_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    load_requests(Outputs(spark, options.output), options.input, options.tab)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    dirs = options.input, options.downloads, options.output
    changes_df = refresh_requests(spark, *dirs, tab=options.tab)
    counts = changes_df.groupBy().sum("kept", "added", "removed").fillna(0).first()
    log.info("%d requests kept, %d added, %d removed", *counts)


def _load_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    workbook_df = load_workbooks(outputs, options.input)
    outputs.publish("workbook_problems", workbook_df.filter("problem IS NOT NULL"))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    import_workbook(Outputs(spark, options.output), options.input, options.url)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Outputs(spark, options.input).table(options.table)
    write_export(table.read(), options.output, options.format)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopgrade", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("--input", required=True, help="folder to read")
    io_args.add_argument("--output", required=True, help="folder to write")

    run = commands.add_parser(
        "run", parents=[io_args], help="run a job and publish its tables"
    )
    run.add_argument(
        "job", nargs="?", default="scorecard_batch", choices=JOBS, metavar="JOB"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running: '5 minutes'"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )
    run.add_argument(
        "--rerun",
        action="append",
        type=datetime.date.fromisoformat,
        metavar="MONTH_END",
        help="a month end that the backfill scores again",
    )
    run.set_defaults(action=_run)

    load = commands.add_parser(
        "load", parents=[io_args], help="add new export files to a feed"
    )
    load.add_argument("feed", choices=FEEDS)
    load.add_argument("--format", choices=["csv", "json"], default="csv")
    load.set_defaults(action=_load)

    for command in (run, load):
        help_text = "the input is the whole feed: follow files that were changed, compacted or removed"
        command.add_argument("--restate", action="store_true", help=help_text)

    requests = commands.add_parser(
        "requests", parents=[io_args], help="load request downloads"
    )
    requests.set_defaults(action=_load_requests)

    refresh = commands.add_parser(
        "refresh", parents=[io_args], help="load requests and rescore"
    )
    refresh.add_argument(
        "--downloads", required=True, help="folder of request downloads"
    )
    refresh.set_defaults(action=_refresh)

    for command in (requests, refresh):
        command.add_argument(
            "--tab", help="the tab that a download replaces, whatever its name"
        )

    workbooks = commands.add_parser(
        "workbooks", parents=[io_args], help="load routes and tabs"
    )
    workbooks.set_defaults(action=_load_workbooks)

    workbook = commands.add_parser(
        "workbook", parents=[io_args], help="import a workbook's tabs"
    )
    workbook.add_argument("url", help="the name by which routes refer to the workbook")
    workbook.set_defaults(action=_import)

    export = commands.add_parser(
        "export", parents=[io_args], help="copy a table to plain files"
    )
    export.add_argument("table")
    export.add_argument("--format", choices=["csv", "json", "parquet"], default="csv")
    export.set_defaults(action=_export)
    return parser
