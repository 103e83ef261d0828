"""Command-line interface. Commands exit with status 0 on success and 1 if the job fails."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple, get_type_hints

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wordloom import commands
from wordloom.errors import WordloomError
from wordloom.session import create_session
from wordloom.sources.scratch import scratch_scope
from wordloom.sources.warehouse import Warehouse


class Program(NamedTuple):
    """A named group of subcommands. Each is a function that takes a warehouse and its CLI arguments."""

    name: str
    description: str
    commands: Sequence[Callable]


BOOKS_PROGRAM = Program("wordloom", "Index and analyse books.", commands.ALL_COMMANDS)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    program: Program = BOOKS_PROGRAM,
) -> int:
    """Run one command and return its exit status, creating a session if ``spark`` is not given."""
    options = vars(_build_parser(program).parse_args(argv))
    command = options.pop("command")
    warehouse_dir = options.pop("warehouse")
    output_path = options.pop("save_to", None)
    n_rows = options.pop("rows", 0)

    spark = spark or create_session(f"wordloom {command.__name__}")
    warehouse = Warehouse(
        spark, warehouse_dir or spark.conf.get("spark.sql.warehouse.dir")
    )
    try:
        with scratch_scope(spark):
            _output_result(command(warehouse, **options), output_path, n_rows)
    except (WordloomError, PySparkException, ValueError) as error:
        print(f"{program.name}: failed: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(
    result: DataFrame | tuple | None, output_path: str | None, n_rows: int
) -> None:
    if not isinstance(result, DataFrame):
        print(
            json.dumps({"status": "succeeded", **(result._asdict() if result else {})})
        )
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=False)


def _build_parser(program: Program) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    parser.add_argument(
        "--warehouse", help="folder of the tables (default: spark.sql.warehouse.dir)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in program.commands:
        docstring = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's required parameters as positional arguments and the rest as options."""
    type_hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=type_hints[name])
        elif type_hints[name] is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=type_hints[name],
                default=parameter.default,
                help="default: %(default)r",
            )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--rows", type=int, default=100, help="rows to print (default: 100)"
        )
        parser.add_argument(
            "--save-to", help="write all rows as Parquet to this new folder instead"
        )
