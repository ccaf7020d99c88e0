"""Tests for the side outputs and state of the streaming jobs."""

from tests import brute_force
from tests.plan_checks import LARGE_INPUT_SETTINGS
from tests.support import assert_same_rows, collect_rows, run_sql
from tickwarden.detector.rules import Limits
from tickwarden.plans.statements import render_sql
from tickwarden.settings import configured
from tickwarden.sources.replay import ARRIVAL_ORDER, replay
from tickwarden.sources.tables import read_table
from tickwarden.sources.topics import FolderTopics
from tickwarden.streaming import cooldown, detection, event_time, idle_reset


def replay_table(spark, data_dir: str, table: str, work_dir):
    return replay(
        read_table(spark, data_dir, table), ARRIVAL_ORDER[table], f"{work_dir}/input"
    )


def test_detector_quarantines_invalid_records_and_bounds_state(
    spark, awkward_dir, tmp_path
):
    records = replay_table(spark, awkward_dir, "narrow_topic", tmp_path)
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    detection.detector_job(
        records, topics, str(tmp_path), Limits(buffer_size=12)
    ).catch_up(f"{tmp_path}/progress")
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("batch")
    )
    assert_same_rows(quarantined, run_sql(awkward_dir, render_sql("tick_quarantine")))

    state = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/progress/detector")
        .select("value.groupState.*")
    )
    assert (
        max(len(buffer) for row in collect_rows(state) for buffer in row.values()) == 12
    )


def test_late_ticks_are_routed_to_side_output(spark, awkward_dir, tmp_path):
    detector = event_time.EventTimeDetector(spark, str(tmp_path))
    detector.job(replay_table(spark, awkward_dir, "tick_history", tmp_path)).catch_up(
        f"{tmp_path}/progress"
    )
    max_event_ms, late_seqs = {}, []
    for tick in brute_force.table(awkward_dir, "tick_history"):
        if (
            brute_force.is_tick(tick)
            and (event_ms := tick["raw_timestamp"]) is not None
        ):
            max_event_ms[tick["code"]] = max(
                max_event_ms.get(tick["code"], event_ms), event_ms
            )
            late_seqs += [tick["seq"]] * (
                event_ms < max_event_ms[tick["code"]] - 60_000
            )
    assert (
        late_seqs
        and sorted(tick["seq"] for tick in collect_rows(detector.late_ticks()))
        == late_seqs
    )


def test_idle_reset_detector_writes_expected_alert_count_per_session(
    spark, awkward_dir, tmp_path
):
    job = idle_reset.idle_reset_job(
        replay_table(spark, awkward_dir, "tick_history", tmp_path), str(tmp_path)
    )
    job.catch_up(f"{tmp_path}/progress")
    alert_counts = dict(
        idle_reset.read_alerts(spark, str(tmp_path))
        .groupBy("first_seq")
        .count()
        .collect()
    )
    for session in brute_force.stream_idle_reset_detector(awkward_dir):
        assert (
            alert_counts.pop(session["first_seq"], 0)
            == session["price_alerts"] + session["volume_alerts"]
        )
    assert not alert_counts


def test_cooldown_deduplicates_suppressed_alerts_across_micro_batches(spark, tmp_path):
    alerts = [(1, 0), *[(2, 1_000)] * 6_000, (3, 299_999), (4, 300_000)]
    df = spark.createDataFrame(alerts, "alert_id bigint, raw_timestamp bigint")
    df = df.selectExpr("*", "'KRW-A' AS code", "'price' AS alert_type")
    with configured(spark, LARGE_INPUT_SETTINGS):
        stream = replay(df, ["alert_id"], f"{tmp_path}/input")
    cooldown.cooldown_job(stream, str(tmp_path)).catch_up(f"{tmp_path}/progress")
    sent = cooldown.read_sent(spark, str(tmp_path)).select("alert_id", "held_before")
    assert sorted(sent.collect()) == [(1, 0), (4, 2)]
