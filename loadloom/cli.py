"""Command-line interface: ``python -m loadloom JOB SOURCE_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from loadloom.forecasting.model import BoostingParams
from loadloom.jobs import IMPORTS, JOBS
from loadloom.period import Period
from loadloom.session import build_session
from loadloom.sources.filesystem import Location
from loadloom.streaming.live import BatchSizeConfig

COMMANDS = JOBS | IMPORTS


def period(text: str) -> Period:
    """Parse a date range such as ``2018-01-01/2019-12-31``."""
    first_day, last_day = text.split("/")
    return Period(date.fromisoformat(first_day), date.fromisoformat(last_day))


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def boosting(text: str) -> BoostingParams:
    """Parse overrides such as ``trees=50,depth=4``; omitted settings keep their defaults."""
    return BoostingParams(**_settings(text))


def sizing(text: str) -> BatchSizeConfig:
    """Parse overrides such as ``area_buckets=256``; omitted settings keep their defaults."""
    return BatchSizeConfig(**_settings(text))


def _settings(text: str) -> dict:
    settings = (setting.split("=") for setting in text.split(","))
    return {name: json.loads(value) for name, value in settings}


# Maps a job parameter's type annotation to its argparse options.
_OPTIONS = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    datetime: {"type": instant, "metavar": "ISO_TIME"},
    Period: {"type": period, "metavar": "FIRST_DAY/LAST_DAY"},
    BoostingParams: {"type": boosting, "metavar": "trees=N,depth=N"},
    BatchSizeConfig: {"type": sizing, "metavar": "batch_bytes=N,area_buckets=N"},
}
_JSON_OPTION = {"type": json.loads, "metavar": "JSON"}


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="loadloom", description="Run a job on a source folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source_dir", help="the folder that holds the sources")
        subparser.add_argument(
            "--result", help="a new folder to write the result to as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=is_required,
                help="required" if is_required else "default: %(default)s",
                **_OPTIONS.get(parameter.annotation, _JSON_OPTION),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run a job in the active Spark session, or in one configured by ``spark-submit``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)
    spark = build_session()
    if result_dir and Location(spark, result_dir).exists():
        raise FileExistsError(
            f"{result_dir} exists already; --result takes a new folder"
        )
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)
