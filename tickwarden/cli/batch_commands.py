"""CLI commands for batch jobs and reports."""

import inspect

from tickwarden.cli.options import (
    CHAT_OPTIONS,
    KAFKA_OPTIONS,
    LIMIT_OPTIONS,
    OUTPUT_OPTIONS,
    TOPIC_OPTIONS,
    Invocation,
    optional_arg,
    required_arg,
)
from tickwarden.jobs import archive, landed, publishing
from tickwarden.plans.catalog import get_all_plans
from tickwarden.storage.tables import VersionedTable
from tickwarden.streaming import notifications


def detect_archive(call: Invocation) -> None:
    """Run both rules over a whole tick archive and write the alert table."""
    archive.detect_archive(
        call.table(call.args.input, "tick_history"), call.args.output, call.limits()
    )


def detect_load(call: Invocation) -> None:
    """Run incremental detection on ticks archived since the last load, resuming from the stored buffers."""
    detector = archive.IncrementalDetector(call.spark, call.args.output, call.limits())
    detector.advance(call.table(call.args.input, "tick_history"), call.args.through_seq)


def replay_landed(call: Invocation) -> None:
    """Rebuild the alerts of a past period from landed files."""
    landed.replay_landed(call.spark, call.args.landed, call.args.output, call.limits())


def compact_landed(call: Invocation) -> None:
    """Compact landed files into one typed, deduplicated table."""
    landed.compact_landed(call.spark, call.args.landed, call.args.output)


def backfill(call: Invocation) -> None:
    """Backfill a copy of the tick archive with missing ticks from landed files."""
    landed.backfill_archive(
        call.table(call.args.input, "tick_history"), call.args.landed, call.args.output
    )


def quarantine(call: Invocation) -> None:
    """Quarantine stored narrow records that are not valid ticks, with the rejection reason."""
    publishing.quarantine_records(
        call.table(call.args.input, "narrow_topic"), call.args.output
    )


def republish(call: Invocation) -> None:
    """Republish stored alerts to both alert topics."""
    alerts = call.table(call.args.input, "alert_history")
    publishing.republish_alerts(
        alerts, call.topics(call.args.topics), call.args.batch_id
    )


def render_notifications(call: Invocation) -> None:
    """Write the chat message of each stored alert to a table."""
    publishing.render_notifications(
        call.table(call.args.input, "alert_history"), call.args.output
    )


def resend_failed(call: Invocation) -> None:
    """Retry the chat messages marked as failed in a job's delivery log."""
    notifications.resend_failed(call.spark, call.args.output, call.courier())


def list_superseded(call: Invocation) -> None:
    """List a versioned table's directories that hold no current rows and can be expired."""
    for directory in VersionedTable(call.spark, call.args.table).superseded():
        print(directory)


def list_plans(call: Invocation) -> None:
    """List the reports, backtests, models and jobs available to `run-plan`."""
    for name, plan in sorted(get_all_plans().items()):
        print(f"{name:<28}{inspect.getdoc(plan)}")


def run_plan(call: Invocation) -> None:
    """Run a plan on a data directory, and show the first rows or write the full result."""
    result_df = get_all_plans()[call.args.plan](call.spark, call.args.data)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show(truncate=60)


_ARCHIVE_OPTIONS = required_arg("--input", "Parquet table of ticks")
_ALERT_OPTIONS = required_arg("--input", "Parquet table of stored alerts")
_LANDED_OPTIONS = required_arg("--landed", "folder of landed JSON-lines files")

COMMANDS = {
    detect_archive: _ARCHIVE_OPTIONS | OUTPUT_OPTIONS | LIMIT_OPTIONS,
    detect_load: _ARCHIVE_OPTIONS
    | OUTPUT_OPTIONS
    | LIMIT_OPTIONS
    | required_arg("--through-seq", "last seq of this load", type=int),
    replay_landed: _LANDED_OPTIONS | OUTPUT_OPTIONS | LIMIT_OPTIONS,
    compact_landed: _LANDED_OPTIONS | OUTPUT_OPTIONS,
    backfill: _ARCHIVE_OPTIONS | _LANDED_OPTIONS | OUTPUT_OPTIONS,
    quarantine: required_arg("--input", "Parquet table of narrow records")
    | OUTPUT_OPTIONS,
    republish: _ALERT_OPTIONS
    | TOPIC_OPTIONS
    | KAFKA_OPTIONS
    | optional_arg("--batch-id", "a folder takes each batch id only once", 0),
    render_notifications: _ALERT_OPTIONS | OUTPUT_OPTIONS,
    resend_failed: OUTPUT_OPTIONS | CHAT_OPTIONS,
    list_superseded: required_arg("--table", "folder of the table"),
    list_plans: {},
    run_plan: (
        {
            "plan": {
                "choices": get_all_plans(),
                "metavar": "PLAN",
                "help": "a name from list-plans",
            }
        }
        | required_arg("--data", "folder with the stored tables")
        | optional_arg("--output", "new folder for the result, as Parquet")
    ),
}
