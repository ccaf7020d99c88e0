"""End-to-end tests that run jobs as in production: through the CLI, each consuming an upstream job's output."""

import json
import re
import signal
import threading
import time
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, collect_rows
from tickwarden import cli
from tickwarden.cli.options import WEBHOOK_ENV_VAR
from tickwarden.jobs.archive import get_alert_table
from tickwarden.plans.catalog import get_all_plans
from tickwarden.sources.alerts import ALERT_COLUMNS, decode_alerts
from tickwarden.sources.landed import read_landed, restore_landed
from tickwarden.sources.tables import SCHEMAS, read_table, table_path
from tickwarden.sources.topics import (
    ISO_ALERT_TOPIC,
    NARROW_TOPIC,
    RAW_TOPIC,
    FolderTopics,
)
from tickwarden.storage.tables import VersionedTable
from tickwarden.streaming.alert_store import read_alert_store
from tickwarden.streaming.detection import read_run_report
from tickwarden.streaming.ledger import read_totals

REPLAY_ARGS = "--replay --progress {own}/progress --output {own} --source"

# Commands not covered by the scenarios below, mapped to their arguments and an output table they must populate.
OTHER_COMMANDS = {
    "detect-and-notify": (
        REPLAY_ARGS + " {narrow_topic} --markets {markets} --topics {own}/t --dry-run",
        "notifications",
    ),
    "detect-and-monitor": (
        REPLAY_ARGS + " {narrow_topic} --topics {own}/topics",
        "backlog",
    ),
    "detect-in-trade-order": (REPLAY_ARGS + " {tick_history} --wait-ms 1000", "late"),
    "detect-with-idle-reset": (REPLAY_ARGS + " {tick_history} --idle-ms 600000", "log"),
    "watch-silence": (REPLAY_ARGS + " {tick_history}", "silences"),
    "drop-resends": (REPLAY_ARGS + " {narrow_topic}", "passed"),
    "keep-candles": (REPLAY_ARGS + " {narrow_topic}", "candles"),
    "keep-quotes": (REPLAY_ARGS + " {raw_topic}", "quotes"),
    "cool-down": (REPLAY_ARGS + " {alert_history} --pause-ms 1000", "sent"),
    "group-episodes": (REPLAY_ARGS + " {alert_history}", "episodes"),
    "track-breadth": (REPLAY_ARGS + " {alert_history}", "alert_minutes"),
    "confirm-alerts": (REPLAY_ARGS + " {alert_history}", "backed_alerts"),
    "deliver": (REPLAY_ARGS + " {alert_history} --dry-run", "notifications"),
    "detect-load": (
        "--input {tick_history} --output {own} --through-seq 1000",
        "state",
    ),
    "replay-landed": ("--landed {landed} --output {own}", "alerts"),
    "backfill": ("--input {tick_history} --landed {landed} --output {own}", "archive"),
    "quarantine": ("--input {narrow_topic} --output {own}", "quarantine"),
    "republish": ("--input {alert_history} --topics {own}/topics", "topics"),
    "render-notifications": ("--input {alert_history} --output {own}", "notifications"),
    "run-plan": ("top_alerts --data {data} --output {own}/top", "top"),
}


def run(spark, command: str) -> None:
    cli.main(command.split(), spark)


def write_frames_atomically(
    base_dir: Path, file_index: int, frames: list[dict]
) -> None:
    """Write frames to a Parquet file, then atomically move it into the feed directory."""
    (base_dir / "feed").mkdir(exist_ok=True)
    write_table(base_dir, "feed_frames", frames)
    Path(table_path(str(base_dir), "feed_frames")).rename(
        base_dir / "feed" / f"{file_index}.parquet"
    )


def assert_feed_alerts_match(spark, topics_dir: str, data_dir: str) -> None:
    alerts_df = decode_alerts(FolderTopics(spark, topics_dir).read(ISO_ALERT_TOPIC))
    published_df = alerts_df.withColumnRenamed("record_offset", "frame_id").select(
        "frame_id", *ALERT_COLUMNS
    )
    assert_same_rows(
        collect_rows(published_df), brute_force.feed_to_alerts_job(data_dir)
    )


def assert_run_report_matches(spark, output_dir: str, data_dir: str) -> None:
    assert_same_rows(
        collect_rows(read_run_report(spark, output_dir)),
        list(brute_force.live_run_report(data_dir)),
    )


def test_separate_jobs_process_feed_incrementally(spark, awkward_dir, tmp_path):
    def build_path_args(job: str) -> str:
        return f"--output {tmp_path}/out/{job} --progress {tmp_path}/progress/{job}"

    frames = brute_force.table(awkward_dir, "feed_frames")
    markets_path = table_path(awkward_dir, "markets")
    for file_index, batch in enumerate([frames[:900], frames[900:]]):
        write_frames_atomically(tmp_path, file_index, batch)
        run(
            spark,
            f"fan-out --source {tmp_path}/feed --markets {markets_path} --topics {tmp_path}/ticks {build_path_args('feed')}",
        )
        run(
            spark,
            f"detect --source {tmp_path}/ticks --topics {tmp_path}/alerts {build_path_args('detector')}",
        )
        run(spark, f"land --source {tmp_path}/ticks {build_path_args('landing')}")
    run(spark, f"store-alerts --source {tmp_path}/alerts {build_path_args('store')}")

    records_by_topic = brute_force.group_rows(
        brute_force.feed_fanout_job(awkward_dir), lambda record: record["topic"]
    )
    delivered_df = read_totals(
        spark, f"{tmp_path}/out/feed", RAW_TOPIC, NARROW_TOPIC
    ).select("stage", "passed")
    assert dict(delivered_df.collect()) == {
        topic: len(records_by_topic[topic]) for topic in (RAW_TOPIC, NARROW_TOPIC)
    }
    assert_run_report_matches(spark, f"{tmp_path}/out", awkward_dir)
    assert read_landed(spark, f"{tmp_path}/out/landing/lines").count() == len(
        records_by_topic[RAW_TOPIC]
    )
    assert_feed_alerts_match(spark, f"{tmp_path}/alerts", awkward_dir)
    stored_alerts = collect_rows(read_alert_store(spark, f"{tmp_path}/out/store"))
    assert sum(alert["records"] for alert in stored_alerts) == len(
        brute_force.feed_to_alerts_job(awkward_dir)
    )


def test_live_pipeline_notifies_while_running_and_flushes_on_shutdown(
    spark, awkward_dir, tmp_path
):
    frames = brute_force.table(awkward_dir, "feed_frames")
    notified = threading.Event()

    def write_remaining_frames_and_stop() -> None:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not notified.wait(0.2):
            if any(tmp_path.glob("out/detector/notifications/batch=*")):
                notified.set()
        write_frames_atomically(tmp_path, 1, frames[1_200:])
        signal.getsignal(signal.SIGTERM)(signal.SIGTERM, None)

    write_frames_atomically(tmp_path, 0, frames[:1_200])
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    threading.Thread(target=write_remaining_frames_and_stop, daemon=True).start()
    try:
        run(
            spark,
            f"run-all --live --dry-run --source {tmp_path}/feed --markets {table_path(awkward_dir, 'markets')} "
            f"--topics {tmp_path}/ticks --alert-topics {tmp_path}/alerts "
            f"--output {tmp_path}/out --progress {tmp_path}/progress",
        )
    finally:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)

    assert notified.is_set() and not spark.streams.active
    assert_feed_alerts_match(spark, f"{tmp_path}/alerts", awkward_dir)
    assert_run_report_matches(spark, f"{tmp_path}/out", awkward_dir)
    raw_records_df = FolderTopics(spark, f"{tmp_path}/ticks").read(RAW_TOPIC)
    assert (
        read_landed(spark, f"{tmp_path}/out/landing/lines").count()
        == raw_records_df.count()
    )


def test_landing_preserves_all_records_and_writes_no_empty_files(
    spark, awkward_dir, tmp_path
):
    command = (
        "land "
        + REPLAY_ARGS.format(own=tmp_path)
        + f" {table_path(awkward_dir, 'raw_topic')}"
    )
    run(spark, command)
    files = sorted(tmp_path.glob("lines/*/*/part-*"))
    lines = [line for file in files for line in file.read_bytes().split(b"\n")[:-1]]
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert all(
        re.fullmatch(r"landed_at=\d{8}_\d{6}", file.parent.name) and file.stat().st_size
        for file in files
    )
    assert len(list(map(json.loads, lines))) + quarantined_count == len(
        brute_force.table(awkward_dir, "raw_topic")
    )
    assert any("점검".encode() in line for line in lines) and not any(
        b"\\uc810" in line for line in lines
    )
    run(spark, command)
    assert sorted(tmp_path.glob("lines/*/*/part-*")) == files


def test_rerun_with_different_limits_overwrites_alert_table(
    spark, awkward_dir, tmp_path
):
    command = f"detect-archive --input {table_path(awkward_dir, 'tick_history')} --output {tmp_path}"
    run(spark, command)
    run(spark, f"{command} --buffer-size 9 --z-limit 3 --ratio-limit 4 --pct-limit 0.7")
    rows = brute_force.table(awkward_dir, "tick_history")
    ticks = list(filter(brute_force.is_tick, rows))
    evaluated_ticks = brute_force.evaluate_ticks_by_code(
        ticks, buffer_size=9, z_limit=3, ratio_limit=4, pct_limit=0.7
    )
    alerts_df = (
        get_alert_table(spark, str(tmp_path)).read().select("seq", "alert_type", "rate")
    )
    assert_same_rows(
        collect_rows(alerts_df), brute_force.extract_alerts(evaluated_ticks, "seq")
    )
    assert VersionedTable(spark, f"{tmp_path}/quarantine").read().count() == len(
        rows
    ) - len(ticks)


def test_compaction_is_idempotent_and_accounts_for_every_line(
    spark, awkward_dir, landed_dir, tmp_path
):
    for _ in range(2):
        run(spark, f"compact-landed --landed {landed_dir} --output {tmp_path}")
    output_rows = [
        row
        for table in ("ticks", "quarantine")
        for row in collect_rows(VersionedTable(spark, tmp_path / table).read())
    ]
    assert sum(row["copies"] for row in output_rows) == len(
        brute_force.table(awkward_dir, "landed_lines")
    )


def test_rejects_input_with_schema_mismatch(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="seq is missing"):
        run(
            spark,
            f"detect-archive --input {table_path(awkward_dir, 'alert_history')} --output {tmp_path}",
        )


def test_notifications_require_webhook_or_dry_run(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(WEBHOOK_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=WEBHOOK_ENV_VAR):
        run(spark, f"resend-failed --output {tmp_path}")


@pytest.fixture(scope="module")
def landed_dir(spark, awkward_dir, tmp_path_factory) -> str:
    lines_dir = f"{tmp_path_factory.mktemp('landed')}/lines"
    restore_landed(read_table(spark, awkward_dir, "landed_lines"), lines_dir)
    return lines_dir


@pytest.mark.parametrize("name", OTHER_COMMANDS)
def test_command_populates_output_table(
    side_by_side, awkward_dir, landed_dir, tmp_path, name
):
    paths = {table: table_path(awkward_dir, table) for table in SCHEMAS} | {
        "data": awkward_dir,
        "landed": landed_dir,
    }

    def run_and_count_rows(spark, name):
        args_template, table = OTHER_COMMANDS[name]
        run(spark, f"{name} {args_template.format(own=tmp_path / name, **paths)}")
        return spark.read.parquet(f"{tmp_path}/{name}/{table}").count()

    assert side_by_side(run_and_count_rows) > 0


def test_list_plans_prints_every_plan_with_description(capsys):
    cli.main(["list-plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: plan.__doc__ for name, plan in get_all_plans().items()
    }
