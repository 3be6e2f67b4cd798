"""Command-line interface: ``python -m larder JOB --data-dir DIR [--work-dir DIR] [options]``.

Each job is a subcommand whose options are derived from the job function's parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larder.errors import LarderError
from larder.plans import (
    early_warning,
    forecasting,
    intake,
    loads,
    quality,
    recovery,
    reports,
    risk,
    supply,
)
from larder.session import build_session
from larder.settings import (
    WASTE_CEILINGS,
    ForecastSettings,
    TriggerSettings,
    RiskThresholds,
)
from larder.sources.downloads import read_downloads
from larder.sources.reports import write_csv
from larder.streaming import forecasting as forecast_streams
from larder.streaming import loads as load_streams
from larder.streaming import totals as total_streams
from larder.vocabulary import REQUIRED_HEADERS

log = logging.getLogger(__name__)

_JOB_MODULES = (
    early_warning,
    intake,
    loads,
    recovery,
    quality,
    risk,
    reports,
    supply,
    forecasting,
    load_streams,
    total_streams,
    forecast_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


@dataclass(frozen=True)
class _Parameter:
    """The CLI options for a job parameter and an optional factory that builds its value."""

    options: Mapping[str, Mapping[str, Any]]
    build: Callable[..., Any] | None = None


def _option(description: str, **kwargs: Any) -> dict[str, Any]:
    return {"help": description, **kwargs}


def _simple_parameter(
    name: str, description: str, **kwargs: Any
) -> dict[str, _Parameter]:
    return {name: _Parameter({name: _option(description, **kwargs)})}


def _read_downloads(**paths: str) -> DataFrame:
    paths_by_kind = {name.removesuffix("_csv"): path for name, path in paths.items()}
    return read_downloads(SparkSession.active(), paths_by_kind)


_PARAMETERS = {
    **_simple_parameter(
        "skip_load", "clean the exports but do not store them", action="store_true"
    ),
    **_simple_parameter(
        "dry_run", "show the merged registers without loading them", action="store_true"
    ),
    **_simple_parameter(
        "csv_out", "also write the merged registers as CSV", action="store_true"
    ),
    **_simple_parameter(
        "waste_unit",
        "the unit of the export's waste rates",
        choices=list(WASTE_CEILINGS),
    ),
    **_simple_parameter("alerts_shown", "the number of alerts to print", type=int),
    **_simple_parameter(
        "as_of", "a day of the month to plan for", type=date.fromisoformat
    ),
    **_simple_parameter("top_n", "the number of categories", type=int),
    **_simple_parameter("school_name", "the school's exact name"),
    **_simple_parameter("inbox", "the folder in which feature rows arrive"),
    **_simple_parameter("statement", "the SQL query", required=True),
    **_simple_parameter(
        "arguments", "the values for the query's question marks", nargs="+"
    ),
    "files": _Parameter(
        {
            f"{kind}_csv": _option(f"read {kind} from this CSV file, folder or pattern")
            for kind in REQUIRED_HEADERS
        },
        _read_downloads,
    ),
    "thresholds": _Parameter(
        {
            "warning": _option(
                "at risk below this share of a month's demand", type=float
            ),
            "safe": _option("caution below this share of a month's demand", type=float),
        },
        RiskThresholds,
    ),
    "settings": _Parameter(
        {
            "long_lag": _option("the longer lag, in rows", type=int),
            "train_share": _option("the share of dates to train on", type=float),
            "train_end": _option("the last training date", type=date.fromisoformat),
            "test_start": _option("the first test date", type=date.fromisoformat),
            "trees": _option("the number of trees in the forest", type=int),
            "max_depth": _option("the greatest depth of a tree", type=int),
            "bins": _option(
                "the ranges per feature that the forest tells apart", type=int
            ),
            "seed": _option("the forest's random seed", type=int),
        },
        ForecastSettings,
    ),
    "pacing": _Parameter(
        {
            "files_per_batch": _option("the most files to take in one batch", type=int),
            "interval": _option(
                "keep running and look for files this often, e.g. '1 minute'"
            ),
            "compact_after": _option(
                "rewrite a table after this many batches", type=int
            ),
        },
        TriggerSettings,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 0 on success, 1 on failure."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    job_name = args["job"]
    try:
        spark = build_session()
        settings = _resolve_settings(JOBS[job_name], args)
        result_df = JOBS[job_name](
            spark, args["data_dir"], args.get("work_dir"), **settings
        )
        if "output" in args:
            write_csv(result_df, args["output"])
        else:
            result_df.show(args["show"], truncate=False)
    except LarderError as exc:
        log.error("%s stopped: %s", job_name, exc)
        return 1
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, _Parameter]:
    names = inspect.signature(job).parameters
    return {name: _PARAMETERS[name] for name in names if name in _PARAMETERS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Early warning of school-meal supply shortages."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--work-dir", help="the folder that keeps what jobs write"
        )
        subparser.add_argument(
            "--output", help="write the whole result as CSV to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
        for parameter in _get_job_parameters(job).values():
            for option, kwargs in parameter.options.items():
                subparser.add_argument("--" + option.replace("_", "-"), **kwargs)
    return parser


def _resolve_settings(
    job: Callable[..., DataFrame], args: Mapping[str, Any]
) -> dict[str, Any]:
    settings = {}
    for name, parameter in _get_job_parameters(job).items():
        if values := {
            option: args[option] for option in parameter.options if option in args
        }:
            settings[name] = (
                parameter.build(**values) if parameter.build else values[name]
            )
    return settings
