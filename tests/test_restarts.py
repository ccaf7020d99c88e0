"""Crash recovery: failures injected at commit boundaries must not change a job's final output."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.plan_checks import EXACT_PLANS, PLANS, check_plan, iter_expected_results
from tests.support import assert_same_rows, collect_rows
from tickwarden.jobs import archive, landed
from tickwarden.plans import stream_jobs
from tickwarden.sources.landed import restore_landed
from tickwarden.sources.tables import read_table
from tickwarden.storage.files import Location
from tickwarden.streaming.job import StreamJob

STREAM_PLANS = [
    name for name in EXACT_PLANS if PLANS[name].__module__ == stream_jobs.__name__
]
CRASH_MESSAGE = "the test stopped the job"


@pytest.fixture(scope="module", autouse=True)
def crashes():
    """Inject one crash before each table commit, and delete each stream's last checkpoint commit to force a replay."""
    original_rename_to = Location.rename_to
    original_catch_up = StreamJob.catch_up
    crashed_paths = set()

    def crash_before_first_commit(staging: Location, target: Location) -> None:
        is_setup_write = "/input/" in target.path or "/starting_buffers/" in target.path
        if not is_setup_write and target.path not in crashed_paths:
            crashed_paths.add(target.path)
            raise OSError(CRASH_MESSAGE)
        original_rename_to(staging, target)

    def catch_up_twice(job: StreamJob, checkpoint_dir: str) -> None:
        retry_on_injected_crash(lambda: original_catch_up(job, checkpoint_dir))
        for commits_dir in Path(checkpoint_dir).glob("*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda marker: int(marker.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        retry_on_injected_crash(lambda: original_catch_up(job, checkpoint_dir))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename_to", crash_before_first_commit)
        patch.setattr(StreamJob, "catch_up", catch_up_twice)
        yield


def retry_on_injected_crash(action):
    while True:
        try:
            return action()
        except (OSError, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_stream_resumes_without_data_loss_or_duplicates(
    side_by_side, awkward_dir, name
):
    assert side_by_side(lambda spark, name: check_plan(spark, name, awkward_dir)) > 0


def test_incremental_load_recovers_from_crash_between_alert_and_state_commits(
    spark, awkward_dir, tmp_path
):
    ticks = read_table(spark, awkward_dir, "tick_history")
    ids = [row["seq"] for row in brute_force.table(awkward_dir, "tick_history")]
    detector = archive.IncrementalDetector(spark, str(tmp_path))
    for _ in ("before the alerts", "before the state"):
        with pytest.raises(OSError, match=CRASH_MESSAGE):
            detector.advance(ticks, ids[1_500])
    assert (detector.alerts.latest(), detector.state.latest()) == (0, -1)

    for through_seq in (ids[-1], ids[1_500], ids[-1]):
        retry_on_injected_crash(
            lambda through_seq=through_seq: detector.advance(ticks, through_seq)
        )
    assert (detector.alerts.latest(), detector.state.latest()) == (1, 1)
    assert_same_rows(
        collect_rows(detector.alerts.read()), brute_force.detector_alerts(awkward_dir)
    )
    assert_same_rows(
        collect_rows(detector.summary()),
        brute_force.incremental_detector_job(awkward_dir),
    )


def test_interrupted_backfill_keeps_archive_readable_and_completes_on_rerun(
    spark, awkward_dir, tmp_path
):
    ticks = read_table(spark, awkward_dir, "tick_history")
    landed_dir = f"{tmp_path}/landed"
    restore_landed(read_table(spark, awkward_dir, "landed_lines"), landed_dir)
    for _ in ("before the copy", "before the quarantine", "before the merge"):
        with pytest.raises(OSError, match=CRASH_MESSAGE):
            landed.backfill_archive(ticks, landed_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/archive").count() == ticks.count()

    for _ in ("completing", "repeating"):
        merged = retry_on_injected_crash(
            lambda: landed.backfill_archive(ticks, landed_dir, str(tmp_path))
        )
        assert_same_rows(
            collect_rows(merged),
            *iter_expected_results("history_backfill_merge", awkward_dir),
        )
