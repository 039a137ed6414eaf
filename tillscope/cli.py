"""Command-line interface: `python -m tillscope JOB DATA_DIR [options]`."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from tillscope.plans.catalog import JOBS, Job
from tillscope.plans.loads import import_csv, reload_tables
from tillscope.plans.stand_ins import create_demo_shop
from tillscope.session import start_session


def day(text: str) -> date:
    """Parse a YYYY-MM-DD date or the literal `today`."""
    return date.today() if text == "today" else date.fromisoformat(text)


_COMMANDS = {
    job.__name__: job for job in (create_demo_shop, import_csv, reload_tables)
} | JOBS
_ARG_PARSERS = {str: str, int: int, Decimal: Decimal, date: day}


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each scalar parameter after the session, using the job's defaults."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=_ARG_PARSERS[arg_type])
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif arg_type in _ARG_PARSERS:
            parser.add_argument(
                option,
                type=_ARG_PARSERS[arg_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(commands: Mapping[str, Job] = _COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillscope")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in commands.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
        subparser.add_argument(
            "--save", help="a new folder to write the whole result to as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = _COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    job = options.pop("job")
    show = options.pop("show")
    save = options.pop("save")
    result = job(start_session(), **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)
