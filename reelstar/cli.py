"""Run any job from the command line: `python -m reelstar JOB LOCATION [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from reelstar.jobs import JOBS
from reelstar.run import DEFAULT_USER, Run
from reelstar.session import build_session

# Parameter types exposed as CLI options. Parameters of other types keep their defaults.
_OPTION_TYPES = {"str": str, "int": int, "float": float}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, location, *options = inspect.signature(job).parameters.values()
    parser.add_argument(location.name)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="rows to print"
    )
    for option in options:
        type_name = option.annotation.removesuffix(" | None")
        if type_name == "Run":
            parser.add_argument(
                "--run-time", type=datetime.fromisoformat, help="in UTC"
            )
            parser.add_argument(
                "--user", help="who is recorded as having loaded the rows"
            )
        elif type_name in _OPTION_TYPES:
            required = option.default is option.empty
            parser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=_OPTION_TYPES[type_name],
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {option.default}",
            )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "reelstar"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program, description="Run a job on a folder of tables."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            commands.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "reelstar",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    run_time = options.pop("run_time", None)
    user = options.pop("user", None)
    if run_time or user:
        options["run"] = Run(run_time or Run.now().at, user or DEFAULT_USER)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelstar").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
