"""Load Spark event logs into a warehouse, keep it sound, and report on it."""

import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence

from afterglow.cli import commands, registry
from afterglow.cli.installation import Installation
from afterglow.functions.dates import validate_date, today, yesterday
from afterglow.plans.daily_load import LoadFailed
from afterglow.plans.quality import QualityFailure
from afterglow.settings import read_settings
from afterglow.storage import LockTimeout
from afterglow.streaming.running import AVAILABLE_NOW

SUCCEEDED, DATA_FAILED, REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code tells bad data from a command or settings that are wrong."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            *map(registry.describe, {**registry.REPORTS, **registry.STREAMS}.values()),
            sep="\n",
        )
        return SUCCEEDED
    try:
        args.run(
            Installation(read_settings(args.settings), f"afterglow {args.command}"),
            args,
        )
    except (LoadFailed, LockTimeout, QualityFailure) as failure:
        print(f"failed: {failure}", file=sys.stderr)
        return DATA_FAILED
    except (ValueError, FileNotFoundError) as mistake:
        print(f"refused: {mistake}", file=sys.stderr)
        return REFUSED
    return SUCCEEDED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="afterglow", description=__doc__)
    parser.add_argument(
        "--settings", default="afterglow.toml", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_option in options:
            add_option(subparser)
        return subparser

    command(commands.setup)
    command(commands.load, _date_option, _cluster_option, _task_options)
    command(commands.redo, _task_options).add_argument("date", type=_day)
    backfill = command(commands.backfill, _date_option, _cluster_option, _task_options)
    backfill.add_argument("table", choices=commands.LOADABLE_TABLES)
    command(commands.compact, _date_option)
    command(commands.check, _date_option, _cluster_option)
    command(commands.diagnose, _date_option, _cluster_option)
    export = command(commands.export)
    export.add_argument("folder")
    export.add_argument("--run-date", type=_day, default=today(), help="default: today")
    command(commands.report, _report_options, _cluster_option, _result_options)
    command(commands.stream, _stream_options, _result_options)
    subparsers.add_parser("list", help="List the reports and the streaming jobs.")
    return parser


def _day(text: str) -> str:
    try:
        return validate_date(text)
    except ValueError as mistake:
        raise ArgumentTypeError(str(mistake)) from mistake


def _date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=_day, default=yesterday(), help="default: yesterday, in UTC"
    )


def _cluster_option(parser: ArgumentParser) -> None:
    parser.add_argument("--cluster", help="default: all clusters")


def _task_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--task-statistics", action="store_true", help="measure stage skew too"
    )
    parser.add_argument(
        "--task-table", action="store_true", help="store every task too"
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=registry.REPORTS, metavar="name", help="see 'list'"
    )
    parser.add_argument("--date", type=_day, help="only this day")
    parser.add_argument("--since", type=_day, help="only this day and later ones")
    parser.add_argument("--output", help="a new folder for the whole result")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=registry.STREAMS, metavar="name", help="see 'list'"
    )
    parser.add_argument(
        "--state-dir", required=True, help="for its checkpoint and its results"
    )
    parser.add_argument(
        "--source", help="the folder of tables to follow; default: the collected"
    )
    parser.add_argument(
        "--interval", help="like '1 minute'; default: stop once caught up"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--set", action="append", default=[], help="a parameter, like limit=5"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
