"""Command-line interface: ``python -m trialframe JOB DATA_DIR OUTPUT_DIR [options]``.

Options are generated from each job's keyword parameters, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from trialframe.catalogue import JOBS, Job
from trialframe.errors import TrialFrameError
from trialframe.plans.subjects.spec import AdslSpec
from trialframe.session import create_session
from trialframe.sources.csv import write_csv
from trialframe.sources.tables import write_table

log = logging.getLogger(__name__)

_WRITERS = {"parquet": write_table, "csv": write_csv}
_POSITIONAL_PARAMS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and write its result to ``OUTPUT_DIR/result``; return the exit status."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    result_format = arguments.pop("format")
    result_path = f"{arguments['output_dir']}/result"
    job_params = inspect.signature(jobs[name]).parameters
    options = {key: value for key, value in arguments.items() if key in job_params}

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trialframe").setLevel(logging.INFO)
    try:
        _WRITERS[result_format](
            jobs[name](create_session(name), **options), result_path
        )
    except TrialFrameError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    log.info("the result is in %s", result_path)
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "trialframe", description="Clinical-trial data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="the folder with the input")
        command.add_argument(
            "output_dir", help="the folder for the result and the job's reports"
        )
        command.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="of the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _POSITIONAL_PARAMS:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    **_infer_option_kwargs(parameter.default),
                )
    return parser


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    """Infer the ``add_argument`` keyword arguments for an option from its default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "help": f"default: {default}"}
    if isinstance(default, AdslSpec):
        return {
            "type": _read_spec,
            "metavar": "FILE",
            "help": "a JSON file of AdslSpec fields",
        }
    if default is None or isinstance(default, Mapping):
        return {"type": json.loads, "metavar": "JSON", "help": "a JSON object"}
    if isinstance(default, tuple):
        return {"nargs": "*", "help": f"default: {', '.join(default)}"}
    return {"type": type(default), "help": f"default: {default}"}


def _read_spec(path: str) -> AdslSpec:
    try:
        return AdslSpec(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
