"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path

from afterdeal.jobs import JOBS
from afterdeal.plans.scenarios import Scenario
from afterdeal.session import build_session
from afterdeal.sources.layout import Layout

_PARSERS = {
    date: date.fromisoformat,
    Layout: lambda path: Layout(**json.loads(Path(path).read_text())),
    Scenario: lambda path: Scenario.from_json(Path(path).read_text()),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterdeal", description="Post-acquisition performance analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", help="a new Parquet folder for the result; else it is shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is None:
        command.add_argument(flag)
    elif default is False:
        command.add_argument(flag, action="store_true")
    else:
        is_multi_value = isinstance(default, tuple)
        value_type = type(default[0] if is_multi_value else default)
        command.add_argument(
            flag,
            type=_PARSERS.get(value_type, value_type),
            nargs="+" if is_multi_value else None,
            default=default,
            help=(
                "as a JSON file" if is_dataclass(value_type) else f"default: {default}"
            ),
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("afterdeal").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
