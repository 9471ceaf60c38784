"""Load aviation master data with Spark, maintain its gold tables and run jobs on its archive."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from skyledger.datasets import Dataset
from skyledger.jobs import JOBS, parameters, parse_arguments, get_job_summary
from skyledger.operators.joins import SKEWED_BLOCKS_CONF_KEY
from skyledger.plans.loading import (
    DATASET_CHOICES,
    INVALID_CHOICE_MESSAGE,
    build_load_date_precedence,
    load_batches,
    replay_quarantine,
)
from skyledger.reports import REPORTS
from skyledger.sources.deliveries import read_batches_as_stream
from skyledger.sources.files import FILE_FORMATS, SAVE_MODES, write_table
from skyledger.sources.gold import ConcurrentPublishError, GoldTable, Version
from skyledger.sources.lake import Lake
from skyledger.streaming.loads import load_stream

# Unless ``--conf`` says otherwise, a command opens no web page, notes no source line for each expression that it
# builds, and lets Spark see hot keys in a shuffle of any width.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    SKEWED_BLOCKS_CONF_KEY: "5",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name. Wrong arguments end the program before a session starts."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        AnalysisException,
        ConcurrentPublishError,
        FileNotFoundError,
        ValueError,
    ) as refusal:
        sys.exit(f"skyledger: {refusal}")


def load(options: argparse.Namespace) -> None:
    """Load those of a dataset's CSV deliveries that are new into silver, quarantine and gold."""
    dataset = (
        options.dataset.named_by_header() if options.by_header else options.dataset
    )
    folder = f"{options.raw}/{dataset.name}"
    counts = load_batches(
        folder, dataset, _get_lake(options), options.since, options.date, options.reload
    )
    print(json.dumps(asdict(counts)))


def watch(options: argparse.Namespace) -> None:
    """Load the CSV files that have landed since the last call, or keep loading them as they land."""
    dataset = options.dataset
    lake = _get_lake(options)
    records = read_batches_as_stream(
        lake.spark, f"{options.raw}/{dataset.name}", dataset
    )
    load_stream(
        records,
        dataset,
        lake,
        build_load_date_precedence(dataset),
        options.every,
        options.keep,
    ).awaitTermination()


def replay(options: argparse.Namespace) -> None:
    """Check the quarantined records against other required columns, and upsert those that pass."""
    dataset = options.dataset.requiring(*options.require)
    _print_version(
        replay_quarantine(
            dataset, _get_lake(options), build_load_date_precedence(dataset)
        )
    )


def versions(options: argparse.Namespace) -> None:
    """List the published versions of a gold table, oldest first."""
    for version in _get_gold_table(options).versions():
        _print_version(version)


def rollback(options: argparse.Namespace) -> None:
    """Make an earlier version of a gold table the current one again, and withdraw the deliveries loaded since."""
    _print_version(_get_gold_table(options).roll_back(options.version))


def withdraw(options: argparse.Namespace) -> None:
    """Take the last loaded delivery out of gold, and keep it out although its files stay."""
    _print_version(_get_gold_table(options).withdraw_last_delivery())


def expose(options: argparse.Namespace) -> None:
    """Keep a gold table at one path that any Parquet reader can open from now on, and print that path."""
    print(_get_gold_table(options).expose())


def compact(options: argparse.Namespace) -> None:
    """Rewrite a gold table without superseded rows and needless small files."""
    _print_version(_get_gold_table(options).compact())


def expire(options: argparse.Namespace) -> None:
    """Expire all but the last versions of a gold table, and list the folders that can then be removed."""
    for folder in _get_gold_table(options).expire(options.keep):
        print(folder)


def export(options: argparse.Namespace) -> None:
    """Write a gold table, or what has changed in it since a version, as a plain folder of files."""
    gold = _get_gold_table(options)
    rows = (
        gold.read()
        if options.changes_since is None
        else gold.changes_since(options.changes_since)
    )
    write_table(rows, options.to, options.format, options.mode)


def report(options: argparse.Namespace) -> None:
    """Build a report from the gold tables and write it."""
    write_table(
        REPORTS[options.report].run(_get_lake(options)),
        options.to,
        options.format,
        options.mode,
    )


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on the archive."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        takes = f" Takes {', '.join(parameters(job))}." if parameters(job) else ""
        print(f"{name:{width}}  {get_job_summary(job)}{takes}")


def run(options: argparse.Namespace) -> None:
    """Run a job on the archive and write its result."""
    job = JOBS[options.job]
    arguments = parse_arguments(
        job, dict(options.set) | ({"root": options.lake} if options.lake else {})
    )
    write_table(
        job(_get_spark_session(options), options.archive, **arguments),
        options.to,
        options.format,
        options.mode,
    )


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=_DEFAULT_SPARK_CONF | dict(options.conf))
        .getOrCreate()
    )


def _get_lake(options: argparse.Namespace) -> Lake:
    return Lake(_get_spark_session(options), options.lake)


def _get_gold_table(options: argparse.Namespace) -> GoldTable:
    return _get_lake(options).gold(options.dataset)


def _print_version(version: Version) -> None:
    shown = {
        name: getattr(version, name)
        for name in ("rows", "folder", "deltas", "loaded", "withdrawn")
    }
    print(json.dumps({"version": version.number, **shown}))


def _dataset(choice: str) -> Dataset:
    for number, dataset in DATASET_CHOICES.items():
        if choice in (str(number), dataset.name):
            return dataset
    raise argparse.ArgumentTypeError(f"{INVALID_CHOICE_MESSAGE}, or a dataset's name")


def _setting(assignment: str) -> tuple[str, str]:
    name, equals, value = assignment.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("write a setting as NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session, dataset, lake, raw, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    session.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    names = ", ".join(
        f"{number} or {choice.name}" for number, choice in DATASET_CHOICES.items()
    )
    dataset.add_argument("dataset", type=_dataset, help=names)
    lake.add_argument(
        "--lake",
        required=True,
        help="the folder that holds silver, quarantine and gold",
    )
    raw.add_argument(
        "--raw",
        required=True,
        help="the folder that holds a folder of CSV files for each dataset",
    )
    output.add_argument("--to", required=True, help="the folder to write")
    output.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="default: csv"
    )
    output.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="if the folder exists; default: error",
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        purpose = command.__doc__
        added = commands.add_parser(
            command.__name__,
            parents=[*shared, session],
            help=purpose,
            description=purpose,
        )
        added.set_defaults(command=command)
        return added

    loading = add(load, dataset, raw, lake)
    loading.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="skip deliveries before this date",
    )
    loading.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the date of an undated delivery; default: today",
    )
    loading.add_argument(
        "--reload",
        action="store_true",
        help="also load what was loaded or withdrawn before",
    )
    loading.add_argument(
        "--by-header",
        action="store_true",
        help="name each file's fields by its own header",
    )
    watching = add(watch, dataset, raw, lake)
    watching.add_argument(
        "--every", help="how often to look for files, such as '10 minutes'"
    )
    watching.add_argument(
        "--keep", type=int, help="how many versions of gold to keep; default: all"
    )
    add(replay, dataset, lake).add_argument(
        "--require", nargs="*", required=True, help="the columns to require"
    )
    add(versions, dataset, lake)
    add(rollback, dataset, lake).add_argument(
        "--version", type=int, required=True, help="the version to return to"
    )
    for command in (withdraw, expose, compact):
        add(command, dataset, lake)
    add(expire, dataset, lake).add_argument(
        "--keep", type=int, required=True, help="how many versions to keep"
    )
    add(export, dataset, lake, output).add_argument(
        "--changes-since", type=int, help="the version to compare with"
    )
    add(report, lake, output).add_argument(
        "report", choices=REPORTS, metavar="report", help=", ".join(REPORTS)
    )
    add(jobs)
    running = add(run, output)
    running.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the jobs command lists"
    )
    running.add_argument(
        "--archive", required=True, help="the folder that holds the archive's tables"
    )
    running.add_argument(
        "--lake",
        help="the lake that the job writes, as its root; default: scratch space",
    )
    running.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a job's parameter, as NAME=VALUE",
    )
    return parser
