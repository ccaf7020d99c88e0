"""Shared CLI arguments, and helpers that resolve them to DataFrames and configuration."""

import argparse
import os
import signal
import threading
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwarden.detector.batch import LIMIT_COLUMNS
from tickwarden.detector.rules import Limits
from tickwarden.settings import build_session, configure_json_parsing
from tickwarden.sources.replay import ARRIVAL_ORDER, replay
from tickwarden.sources.tables import SCHEMAS, enforce_schema, stream_files
from tickwarden.sources.topics import Topics, open_topics
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.notifications import Notifier, dry_run_sender, webhook_sender

WEBHOOK_ENV_VAR = "TICKWARDEN_WEBHOOK_URL"

# Maps each flag to its `ArgumentParser.add_argument` keyword arguments. Merge groups with `|`.
Options = dict[str, dict]


def required_arg(flag: str, description: str, **kwargs) -> Options:
    """Define a required argument."""
    return {flag: {"required": True, "help": description, **kwargs}}


def optional_arg(flag: str, description: str, default: object = None) -> Options:
    """Define an optional argument whose type is inferred from its default, or is a string if there is none."""
    if default is None:
        return {flag: {"help": description}}
    return {
        flag: {
            "help": f"{description} (default: {default})",
            "default": default,
            "type": type(default),
        }
    }


def flag_arg(flag: str, description: str) -> Options:
    """Define a boolean flag."""
    return {flag: {"action": "store_true", "help": description}}


OUTPUT_OPTIONS = required_arg("--output", "folder for the tables that the job writes")
MARKET_OPTIONS = required_arg("--markets", "Parquet table of the subscribed codes")
TOPIC_OPTIONS = required_arg(
    "--topics",
    "where to publish: kafka://host:port, or a folder that no other job publishes to",
)
KAFKA_OPTIONS = {
    "--kafka-option": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "option for the Kafka connector",
    }
}
CHAT_OPTIONS = flag_arg(
    "--dry-run", f"log the chat messages without posting them to ${WEBHOOK_ENV_VAR}"
)
LIMIT_OPTIONS = (
    optional_arg("--buffer-size", "ticks that the rules look back", Limits.buffer_size)
    | optional_arg(
        "--z-limit", "robust score at which a volume spike alerts", Limits.z_limit
    )
    | optional_arg(
        "--ratio-limit", "times the mean volume that makes a spike", Limits.ratio_limit
    )
    | optional_arg(
        "--pct-limit", "percent from the mean at which a price alerts", Limits.pct_limit
    )
)
STREAM_OPTIONS = (
    required_arg(
        "--source",
        "kafka://host:port, a folder of topics, or a folder in which Parquet files arrive in order",
    )
    | flag_arg(
        "--replay",
        "the source is a stored Parquet table, to be played in its original order",
    )
    | OUTPUT_OPTIONS
    | required_arg(
        "--progress", "checkpoint folder; a job that finds its own there resumes"
    )
    | flag_arg(
        "--live",
        "keep running until interrupted, instead of ending once the source is worked off",
    )
    | KAFKA_OPTIONS
)


@dataclass(frozen=True)
class Invocation:
    """A command's parsed arguments and, optionally, an existing Spark session to run it in."""

    args: argparse.Namespace
    session: SparkSession | None = None

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, initialized lazily."""
        return configure_json_parsing(
            self.session or build_session(f"tickwarden {self.args.name}")
        )

    def limits(self) -> Limits:
        """Build the detector limits from the parsed arguments."""
        return Limits(*(getattr(self.args, name) for name in LIMIT_COLUMNS))

    def table(self, path: str, schema_name: str) -> DataFrame:
        """Read a Parquet table and validate it against the named schema."""
        return enforce_schema(self.spark.read.parquet(path), schema_name)

    def markets(self) -> DataFrame:
        """Read the table of subscribed market codes."""
        return self.table(self.args.markets, "markets")

    def topics(self, address: str) -> Topics:
        """Open the topics at a Kafka broker address or directory path."""
        return open_topics(
            self.spark,
            address,
            dict(option.split("=", 1) for option in self.args.kafka_option or ()),
        )

    def courier(self) -> Notifier:
        """Build the chat notifier. The webhook URL is a secret, so it is read from the environment."""
        if self.args.dry_run:
            return Notifier(dry_run_sender)
        if WEBHOOK_ENV_VAR not in os.environ:
            raise SystemExit(f"set {WEBHOOK_ENV_VAR}, or pass --dry-run")
        return Notifier(webhook_sender(os.environ[WEBHOOK_ENV_VAR]))

    def stream(self, table: str, *topics: str) -> DataFrame:
        """Read the source as a stream with the named table's schema, consuming `topics` if given."""
        source = self.args.source
        if self.args.replay:
            return replay(
                self.table(source, table),
                ARRIVAL_ORDER[table],
                f"{self.args.progress}/replay",
            )
        return (
            self.topics(source).stream(*topics)
            if topics
            else stream_files(self.spark, source, SCHEMAS[table])
        )

    def run(self, job: StreamJob) -> None:
        """Process all available input. A live job runs until SIGINT or SIGTERM, then flushes pending data."""
        if not self.args.live:
            job.catch_up(self.args.progress)
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        job.run_live(self.args.progress, stop_event)
