"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from nextbuy.jobs import JOBS
from nextbuy.session import get_session
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.workspace import releasing_intermediates

log = logging.getLogger(__name__)

# Help for shared options and settings class fields. Job-specific options are described in the job's docstring.
OPTION_HELP = {
    "source": "the data set: a folder of <table>.parquet, or catalog:<database>",
    "output": "the folder to write to; without it, a new one under spark.checkpoint.dir",
    "model_path": "the 'model' folder that a training job wrote",
    "excluded_status": "order lines with exactly this status are left out",
    "target_brands": "the offer's brands, instead of the table target_brands",
    "seed": "fixes every random choice",
    "rounds": "how many trees to grow before the best round is chosen",
    "depth": "the most tests on the way to a leaf",
    "learning_rate": "the share of its full step that each tree takes",
    "n_batches": "how many consecutive parts the log is applied in",
    "files_per_batch": "the most new files in one micro-batch",
    "interval": "keep running and look for new files this often, such as '1 minute'",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    program: str = "nextbuy",
) -> int:
    """Run the job named in ``argv`` and return the exit code."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nextbuy").setLevel(logging.INFO)
    job = options["job"]
    try:
        job_kwargs = {
            p.name: _resolve_argument(p, options) for p in _get_job_parameters(job)
        }
        with releasing_intermediates():
            _output_result(
                job(get_session(job.__name__), **job_kwargs),
                options["save_result"],
                options["show"],
            )
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        log.error("%s stopped: %s", job.__name__, exc)
        return 1
    return 0


def build_parser(
    jobs: Sequence[Callable] = JOBS, program: str = "nextbuy"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for setting in inspect.signature(
                    parameter.annotation
                ).parameters.values():
                    _add_option(subparser, setting)
            else:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="also publish the returned rows as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if typing.get_origin(arg_type) is Sequence:
        (arg_type,), kwargs["nargs"] = typing.get_args(arg_type), "+"
    help_text = OPTION_HELP.get(parameter.name, "")
    if (default := kwargs.get("default")) is not None:
        help_text += f" (default: {' '.join(map(str, default)) if 'nargs' in kwargs else default})"
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        help=help_text,
        **kwargs,
    )


def _resolve_argument(parameter: inspect.Parameter, options: dict):
    arg_type = parameter.annotation
    if dataclasses.is_dataclass(arg_type):
        return arg_type(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(arg_type)
            }
        )
    return options[parameter.name]


def _output_result(result_df: DataFrame, output_path: str | None, n_rows: int) -> None:
    if output_path:
        result_df = publish_table(result_df, output_path)
    if n_rows:
        result_df.show(n_rows, truncate=40)
