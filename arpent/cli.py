"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence

from arpent.catalog import JOB_MODULES, jobs
from arpent.session import build_session
from arpent.sources.tables import write_table


def main(
    argv: Sequence[str] | None = None, topics: Sequence[str] = JOB_MODULES
) -> None:
    """Run the selected job, optionally write its full result, and print the first rows."""
    options = vars(_build_parser(topics).parse_args(argv))
    job = jobs(topics)[options.pop("job")]
    result_path = options.pop("result")
    n_rows = options.pop("show")
    result_df = job(build_session(), **options)
    if result_path:
        result_df = write_table(result_df, result_path)
    result_df.show(n_rows, truncate=40)


def _build_parser(topics: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arpent", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(topics).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="store the returned rows as a Parquet table",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="how many rows to print"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add options for a job's optional parameters: flags, numbers, strings, sequences and mappings (as JSON)."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif typing.get_origin(parameter.annotation) is Mapping:
            parser.add_argument(
                option, type=json.loads, default=parameter.default, metavar="JSON"
            )
        elif arg_type in (int, float, str):
            nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
            parser.add_argument(
                option,
                type=arg_type,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )
