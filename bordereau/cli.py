"""Command-line interface: ``python -m bordereau <job> <source> [options]``.

Options are generated from each job's function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from bordereau.defaults import PREVIOUS_RUN
from bordereau.functions.dates import to_business_date
from bordereau.jobs import JOBS
from bordereau.operators.periods import month_start
from bordereau.session import build_session

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_PREVIEW_ROWS = 20
_COMMON_OPTIONS = {
    "as_of": "date to report on",
    "run_at": "time of the run, in UTC",
    "target": "folder for the tables that the job stores; without it they go to a scratch folder",
}


def build_parser(
    now: datetime, jobs: Mapping[str, Callable] = JOBS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Default report dates are derived from ``now``."""
    parser = argparse.ArgumentParser(
        prog="bordereau", description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="folder of the input, or catalog:<database> for input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter, now)
        subparser.add_argument(
            "--output",
            help="new folder to write the result to; without it a preview is printed",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="file format of the output (default: parquet)",
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        (element_type,) = get_args(param_type)
        kwargs = {"nargs": "*", "type": _CONVERTERS.get(element_type, element_type)}
    else:
        kwargs = {"type": _CONVERTERS.get(param_type, param_type)}

    default = parameter.default
    help_text = _COMMON_OPTIONS.get(parameter.name, "")
    if default is not None:
        default = _get_default_dates(now).get(parameter.name, default)
        help_text += f" (default: {' '.join(map(str, default)) if isinstance(default, tuple) else default})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        help=help_text or None,
        **kwargs,
    )


def _get_default_dates(now: datetime) -> dict[str, date]:
    """Return defaults relative to ``now`` for the date parameters that have fixed defaults in the library."""
    today = to_business_date(now)
    quarter_end = month_start(today, -((today.month - 1) % 3)) - timedelta(days=1)
    return {
        "as_of": today,
        "run_at": now,
        "first_run": today,
        "reported_on": month_start(today, -1).replace(day=PREVIOUS_RUN.day),
        "cutoff": quarter_end,
        "opening_date": quarter_end,
        "year_start": date(today.year, 1, 1),
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(
        build_parser(datetime.now(UTC).replace(microsecond=0), jobs).parse_args(argv)
    )
    job, output, file_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bordereau").setLevel(logging.INFO)
    logging.getLogger(__name__).info(
        "%s with %s",
        job,
        ", ".join(f"{name}={value}" for name, value in options.items()),
    )
    result_df = jobs[job](build_session(), **options)
    if output:
        result_df.write.save(output, format=file_format, header=True)
    else:
        result_df.show(_PREVIEW_ROWS)
