"""Command-line interface: ``playledger <job> <data_dir> [options]``, plus two storage listing commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from playledger.jobs import JOBS
from playledger.session import get_or_create_session
from playledger.sources.day_table import find_unreferenced_folders
from playledger.sources.inputs import list_tables

Commands = Mapping[str, Callable]


def _list_unused(spark: SparkSession, data_dir: str) -> list[str]:
    """List folders that tables no longer reference, which are safe to delete while no job is running."""
    tables = list_tables(spark, data_dir)
    return [
        folder
        for table in tables
        for folder in find_unreferenced_folders(spark, f"{data_dir}/{table}")
    ]


_LISTINGS = {"tables": list_tables, "unused": _list_unused}

# Help text for options shared by several jobs; other options are documented in their job's description.
_OPTION_HELP = {
    "out_dir": "folder for the job's tables and checkpoints; a later run with the same one goes on from them",
    "source": "where events come from: the event 'log' (default) or the raw 'topic'",
    "as_of": "the moment that counts as now, in ISO 8601 and UTC (default: %(default)s)",
    "cutoff": "learn from the time before this moment, and predict from it on (default: %(default)s)",
    "limit": "rows per ranking (default: %(default)s)",
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    """Add a subcommand with options derived from the job's signature."""
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("data_dir", help="folder with the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=str if parameter.default is None else type(parameter.default),
            default=parameter.default,
            help=_OPTION_HELP.get(parameter.name, "default: %(default)r"),
        )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )


def _build_parser(
    program: str, description: str, jobs: Commands, listings: Commands
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, listing in listings.items():
        subparsers.add_parser(name, help=inspect.getdoc(listing)).add_argument(
            "data_dir"
        )
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def run_command(
    program: str,
    description: str,
    jobs: Commands,
    listings: Commands,
    argv: Sequence[str] | None,
) -> None:
    """Run the job or listing command selected by ``argv``, and print or save its result."""
    args = vars(_build_parser(program, description, jobs, listings).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    command = args.pop("command")
    spark = get_or_create_session(f"{program} {command}", **dict(args.pop("conf")))
    if command in listings:
        for line in listings[command](spark, args["data_dir"]):
            print(line)
        return
    rows_to_show = args.pop("show")
    output_path = args.pop("save")
    result_df = jobs[command](spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
    elif rows_to_show:
        result_df.show(rows_to_show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the telemetry jobs."""
    run_command("playledger", "Video-player telemetry on Spark.", JOBS, _LISTINGS, argv)
