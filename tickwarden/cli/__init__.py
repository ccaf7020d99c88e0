"""The `tickwarden` CLI. Runs any job with its sources, outputs, checkpoint directory and thresholds as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickwarden.cli import batch_commands, stream_commands
from tickwarden.cli.options import Invocation


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tickwarden", description="Volume-spike and price-deviation alerts on Spark."
    )
    subcommands = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)
    for handler, options in (
        stream_commands.COMMANDS | batch_commands.COMMANDS
    ).items():
        description = inspect.getdoc(handler)
        subcommand = subcommands.add_parser(
            handler.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subcommand.set_defaults(action=handler)
        for flag, settings in options.items():
            subcommand.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickwarden").setLevel(logging.INFO)
    args.action(Invocation(args, spark))
