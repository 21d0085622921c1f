"""Command-line interface: one subcommand per query or load job, with its parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from martkit import jobs
from martkit.session import start_session
from martkit.sources.warehouse import Warehouse

_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}
_DEFAULT_HINT = "default: %(default)s"
_ROWS_SHOWN = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Any resulting rows are written to ``--output`` if set, or else previewed."""
    options = vars(build_parser().parse_args(arguments))
    job, data_dir, output_path = (
        options.pop(name) for name in ("job", "data", "output")
    )
    spark = start_session()
    if "warehouse" in options:
        warehouse = Warehouse.at(spark, data_dir, options.pop("warehouse"))
        result = job(warehouse, **options)
    else:
        result = job(spark, data_dir, **options)

    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job whose required parameters are simple types.

    Parameters of other types can only be set through the Python API.
    """
    parser = argparse.ArgumentParser(prog="martkit", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    load_jobs = jobs.discover_loads()
    for name, job in sorted({**jobs.discover_queries(), **load_jobs}.items()):
        parameters = list(inspect.signature(job).parameters.values())[
            1 if name in load_jobs else 2 :
        ]
        if any(
            p.default is p.empty and _get_parameter_type(p) not in _PARSERS
            for p in parameters
        ):
            continue
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the raw tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the resulting rows, as Parquet"
        )
        if name in load_jobs:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of stored tables"
            )
        for parameter in parameters:
            _add_cli_argument(subparser, parameter)
    return parser


def _add_cli_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = _get_parameter_type(parameter)
    if param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, type=_PARSERS[param_type], required=True)
    elif param_type in _PARSERS:
        default = parameter.default
        subparser.add_argument(
            flag, type=_PARSERS[param_type], default=default, help=_DEFAULT_HINT
        )


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's type annotation, unwrapping ``T | None`` to ``T``."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(typing.get_args(param_type)) - {NoneType}
    return param_type
