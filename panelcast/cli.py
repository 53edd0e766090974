"""Command-line interface: ``python -m panelcast JOB SOURCE [options]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from panelcast.catalog import discover_jobs
from panelcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    result_df = discover_jobs()[job_name](
        build_session(f"panelcast {job_name}"), source, **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter of that job."""
    parser = argparse.ArgumentParser(
        prog="panelcast",
        description="Run a forecasting job. Lists and settings are given as JSON; @FILE reads arguments from a file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
        for option in list(inspect.signature(job).parameters.values())[2:]:
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=partial(_parse_option, option),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {option.default}",
            )
    return parser


def _parse_option(option: inspect.Parameter, text: str) -> Any:
    is_optional_str = (
        str in getattr(option.annotation, "__args__", ()) and option.default is None
    )
    if is_optional_str or option.annotation is str:
        return text
    try:
        return _coerce_to_default_type(
            option.default, text if option.annotation is date else json.loads(text)
        )
    except (TypeError, ValueError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """Coerce a JSON value to the type of ``default``. For dataclasses, only the overridden fields are needed."""
    if isinstance(default, date):
        return date.fromisoformat(value)
    if dataclasses.is_dataclass(default):
        overrides = {
            name: _coerce_to_default_type(getattr(default, name), field)
            for name, field in value.items()
        }
        return dataclasses.replace(default, **overrides)
    if isinstance(default, tuple):
        return tuple(_coerce_to_default_type(default[0], element) for element in value)
    return value
