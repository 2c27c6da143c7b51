"""Command-line interface: ``python -m quotemill JOB SOURCE [options]``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_args

from quotemill.jobs import get_all_jobs
from quotemill.session import build_session
from quotemill.settings import DEFAULT_NOW

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its result or write it as Parquet."""
    logging.basicConfig()
    logging.getLogger("quotemill").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    result_df = job(build_session(), source, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Coin and stock market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="folder of <table>.parquet files or folders, such as a warehouse",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``10m``, ``6h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(f"{text!r} is not a span such as 10m")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_ARGUMENT_PARSERS: dict[type, tuple[Callable[[str], object], str]] = {
    str: (str, "TEXT"),
    int: (int, "INTEGER"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (duration, "30s|10m|6h|7d"),
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parse, metavar = _ARGUMENT_PARSERS[arg_type]
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=parse, metavar=metavar, required=True)
    elif parameter.default is DEFAULT_NOW:
        parser.add_argument(
            flag,
            type=parse,
            metavar=metavar,
            default=datetime.now(UTC),
            help="default: now, in UTC",
        )
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=parse, metavar=metavar, default=parameter.default, help=help_text
        )
