"""Command-line interface. Each function registered in ``commands`` is a subcommand; its parameters are the options."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelake.cli.commands import COMMANDS
from farelake.cli.options import OPTIONS, PATH_OPTIONS
from farelake.errors import SPARK_ERRORS, FarelakeError, error_summary
from farelake.runtime.filesystem import require_disjoint_paths
from farelake.runtime.session import build_session
from farelake.sources.publishing import replace_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    name, save_to, num_rows = (
        options.pop(key) for key in ("command", "save_to", "show")
    )
    try:
        spark = build_session(f"farelake {name}")
        if save_to:
            for path in filter(None, map(options.get, PATH_OPTIONS)):
                require_disjoint_paths(spark, path, save_to)
        result: DataFrame | None = COMMANDS[name](spark, **options)
        if result is not None and save_to:
            replace_table(result, save_to)
        elif result is not None:
            result.show(num_rows, truncate=False)
    except (FarelakeError, OSError, ValueError, *SPARK_ERRORS) as error:
        print(f"farelake {name}: {error_summary(error)}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelake", description="Load, maintain and analyse a lake of taxi trips."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--save-to",
            help="publish the whole result as Parquet instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=300, help="the number of rows to print"
        )
    return parser
