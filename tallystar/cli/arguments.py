"""The arguments of each command."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime

from tallystar.cli import commands
from tallystar.cli.choices import QUALITY_GATES, MODELS, REPORTS, STREAMS
from tallystar.jobs.daily import DEFAULT_RETRY
from tallystar.sources.jdbc import Database

_URL_HELP = f"a JDBC URL; the password is read from {commands.PASSWORD_VARIABLE}"


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen function in `command`."""
    parser = ArgumentParser(prog="tallystar", description="A sales warehouse on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        options = subparsers.add_parser(name, help=text, description=text)
        options.set_defaults(command=command)
        for add_shared in shared:
            add_shared(options)
        return options

    options = add(commands.init, _warehouse, _login)
    origin = options.add_mutually_exclusive_group()
    origin.add_argument("--extract", help="a folder with the five tables as Parquet")
    origin.add_argument("--database", dest="url", help=_URL_HELP)
    options.add_argument(
        "--keep-history",
        action="store_true",
        help="keep versions of customers and products",
    )

    options = add(commands.load, _warehouse, _retry_delay, _gate)
    options.add_argument("source", help="the folder with the two files")
    options.add_argument(
        "--loaded-at", type=datetime.fromisoformat, help="default: now, in UTC"
    )

    add(commands.backfill, _warehouse, _landing, _days, _retry_delay, _gate)
    add(commands.watch, _warehouse, _landing, _retry_delay, _interval, _gate)
    add(commands.validate, _landing, _days, _rows)
    add(commands.quarantine, _warehouse, _landing, _days, _rows)

    add(commands.catch_up, _warehouse, _staged, _gate)
    add(commands.correct, _warehouse, _staged)

    options = add(commands.consolidate, _warehouse)
    options.add_argument(
        "extract", help="a folder with the other star's tables as Parquet"
    )
    options.add_argument(
        "--table-prefix", default="", help="what their names start with"
    )

    options = add(commands.stream, _warehouse, _interval)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("inbox", help="the folder that Parquet files are moved into")
    options.add_argument(
        "--output", help="keep the job's tables here, apart from the warehouse"
    )

    options = add(commands.withdraw, _warehouse)
    options.add_argument("day", type=date.fromisoformat)

    add(commands.remove_reloads, _warehouse)
    add(commands.repair_orphans, _warehouse)
    add(commands.compact, _warehouse)
    add(commands.check, _warehouse)

    options = add(commands.diff, _warehouse, _rows)
    options.add_argument(
        "--commits", type=int, default=3, help="default: 3, those of a daily load"
    )

    options = add(commands.sql, _warehouse, _rows, _output)
    options.add_argument("query")

    options = add(commands.report, _warehouse, _rows, _output)
    options.add_argument("name", choices=REPORTS)

    add(commands.train, _warehouse, _model)
    add(commands.score, _warehouse, _model, _rows, _output)
    add(commands.publish, _warehouse, _rows)
    add(commands.export, _warehouse)

    options = add(commands.sync, _warehouse, _login, _rows)
    options.add_argument("url", help=_URL_HELP)

    options = add(commands.retired, _warehouse)
    options.add_argument("--keep", type=int, default=30, help="commits to keep")
    return parser


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument("location", help="the warehouse's folder")
    options.add_argument("--prefix", default="", help="put before the database names")


def _landing(options: ArgumentParser) -> None:
    options.add_argument("landing", help="a folder of drops named YYYY-MM-DD")


def _staged(options: ArgumentParser) -> None:
    options.add_argument("extract", help="a folder with staging tables as Parquet")


def _gate(options: ArgumentParser) -> None:
    text = "publish no facts of a batch that fails these checks; all of them if none is named"
    options.add_argument(
        "--gate",
        choices=QUALITY_GATES,
        nargs="?",
        const="all",
        default="off",
        help=text,
    )


def _model(options: ArgumentParser) -> None:
    options.add_argument("name", choices=MODELS)
    options.add_argument("model", help="the folder of the saved model")


def _days(options: ArgumentParser) -> None:
    options.add_argument(
        "--since", type=date.fromisoformat, default=date.min, metavar="DAY"
    )
    options.add_argument(
        "--until", type=date.fromisoformat, default=date.max, metavar="DAY"
    )


def _retry_delay(options: ArgumentParser) -> None:
    default = DEFAULT_RETRY.delay_seconds
    options.add_argument(
        "--retry-delay", type=float, default=default, metavar="SECONDS"
    )


def _interval(options: ArgumentParser) -> None:
    options.add_argument(
        "--interval", help='keep running and look this often, such as "5 minutes"'
    )


def _login(options: ArgumentParser) -> None:
    options.add_argument("--user", help="the database user")
    options.add_argument("--connections", type=int, default=Database.connections)


def _rows(options: ArgumentParser) -> None:
    options.add_argument("--rows", type=int, default=100, help="the most rows to print")


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write all rows as Parquet to this new folder instead"
    )
