"""Streaming tables over many micro-batches, with restarts, late rows and redelivered records."""

import json
import logging
import random
import re
import threading
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import brute_force
from tests.awkward_tables import from_epoch_ms, write_table
from tests.support import assert_same_rows, collect_rows, run_sql
from tickwarden.plans.statements import render_sql
from tickwarden.sources.landed import read_landed
from tickwarden.sources.tables import SCHEMAS, read_table, stream_table, table_path
from tickwarden.sources.topics import NARROW_TOPIC, RAW_TOPIC, FolderTopics
from tickwarden.streaming import (
    alert_store,
    confirmation,
    dedup,
    detection,
    episodes,
    fanout,
    landing,
    live_table,
    market_tables,
)
from tickwarden.streaming.ledger import read_totals
from tickwarden.streaming.new_alerts import out_of_order_alerts_table

# Plan name -> (source table, job factory, result reader).
JOBS = {
    "stream_minute_candles": (
        "narrow_topic",
        market_tables.candles_job,
        market_tables.read_candles,
    ),
    "stream_latest_quote": (
        "raw_topic",
        market_tables.quotes_job,
        market_tables.read_quotes,
    ),
    "stream_alert_store": (
        "alert_topics",
        alert_store.alert_store_job,
        alert_store.read_alert_store,
    ),
    "stream_tick_dedup": ("narrow_topic", dedup.dedup_job, dedup.read_passed),
    "stream_confirmed_alerts": (
        "alert_history",
        confirmation.confirmation_job,
        confirmation.read_confirmations,
    ),
}
CODES = 10


def run_batches(
    spark, base_dir: Path, table: str, build_job, *runs: list[list[dict]]
) -> None:
    """Restart the job for each run, feeding it each list of rows as one micro-batch."""
    (base_dir / "source").mkdir(parents=True)
    for batches in runs:
        for rows in batches:
            write_table(base_dir, table, rows)
            Path(table_path(str(base_dir), table)).rename(
                base_dir / f"source/{len(list(base_dir.glob('source/*'))):03d}"
            )
        stream = (
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(f"{base_dir}/source")
        )
        build_job(stream, f"{base_dir}/output").catch_up(f"{base_dir}/progress")
    commit_counts = {
        len(list(commits.glob("[0-9]*")))
        for commits in base_dir.glob("progress/*/commits")
    }
    assert commit_counts == {sum(map(len, runs))}


def run_reference_sql(
    name: str, base_dir: Path, batches: list[list[dict]]
) -> list[dict]:
    for table in SCHEMAS:
        write_table(
            base_dir,
            table,
            [row for rows in batches for row in rows] if table == JOBS[name][0] else [],
        )
    return run_sql(str(base_dir), render_sql(name))


def make_out_of_order_batches(data_dir: str, table: str) -> list[list[dict]]:
    """Split the table into three random batches so many rows arrive late, then redeliver the first as a fourth."""
    rows = list(brute_force.table(data_dir, table))
    random.Random(1).shuffle(rows)
    next_offset = max(row["record_offset"] for row in rows) + 1
    return [
        rows[::3],
        rows[1::3],
        rows[2::3],
        [row | {"record_offset": next_offset + i} for i, row in enumerate(rows[::3])],
    ]


def make_minute_batches(table: str, num_batches: int) -> list[list[dict]]:
    """Build one batch per minute with one row per code. From the sixth on, each also has a row five minutes late."""

    def make_row(row_id: int, code: int, minute: int, alert_type: str) -> dict:
        tick = {
            "code": f"KRW-{code}",
            "trade_price": 1 + row_id,
            "trade_volume": 1,
            "raw_timestamp": 60_000 * minute,
        }
        if table == "alert_history":
            return tick | {"alert_id": row_id, "alert_type": alert_type}
        value = json.dumps(tick).encode()
        return {
            "record_offset": row_id,
            "partition_no": 0,
            "record_ts": from_epoch_ms(0),
            "record_value": value,
        }

    return [
        [make_row(100 * minute + code, code, minute, "price") for code in range(CODES)]
        + [make_row(100 * minute + 99, 0, minute - 5, "volume")] * (minute >= 5)
        for minute in range(num_batches)
    ]


@pytest.mark.parametrize(
    "name", ["stream_minute_candles", "stream_latest_quote", "stream_alert_store"]
)
def test_output_is_unaffected_by_restarts_late_rows_and_redelivery(
    side_by_side, awkward_dir, tmp_path, name
):
    def check(spark, name):
        (table, build_job, read_result), base_dir = JOBS[name], tmp_path / name
        batches = make_out_of_order_batches(awkward_dir, table)
        run_batches(spark, base_dir, table, build_job, batches[:2], batches[2:])
        rows = collect_rows(read_result(spark, f"{base_dir}/output"))
        assert_same_rows(rows, run_reference_sql(name, base_dir, batches))
        if name == "stream_alert_store":
            num_rejected = (
                spark.read.parquet(f"{base_dir}/output/quarantine")
                .filter("reason IS NOT NULL")
                .count()
            )
            assert (
                0
                < num_rejected
                == sum(map(len, batches)) - sum(row["records"] for row in rows)
            )

    side_by_side(check)


@pytest.fixture(scope="module")
def rows_read():
    """Record how many stored rows each micro-batch looks up, keyed by table path."""
    counts = {}
    original_lookup = live_table.stored_alongside

    def counting_lookup(table, *args):
        stored_df = original_lookup(table, *args)
        counts.setdefault(table.root.path, []).append(stored_df.count())
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(live_table, "stored_alongside", counting_lookup)
        patch.setattr(dedup, "stored_alongside", counting_lookup)
        yield counts


@pytest.mark.parametrize(
    "name", ["stream_minute_candles", "stream_tick_dedup", "stream_confirmed_alerts"]
)
def test_rows_read_and_written_per_batch_stay_bounded(
    side_by_side, rows_read, tmp_path, name
):
    def check(spark, name):
        (table, build_job, read_result), base_dir = JOBS[name], tmp_path / name
        batches = make_minute_batches(table, 21)
        spark.conf.set("spark.tickwarden.streamPartitions", 1)
        run_batches(spark, base_dir, table, build_job, batches)
        assert_same_rows(
            collect_rows(read_result(spark, f"{base_dir}/output")),
            run_reference_sql(name, base_dir, batches),
        )

        versions = sorted(base_dir.glob("output/*/version=*"))
        rows_written = [
            sum(pq.read_metadata(file).num_rows for file in version.rglob("*.parquet"))
            for version in versions
        ]
        rows_compacted = rows_written.pop(15)
        assert (
            len(rows_written) == 20
            and max(rows_written) <= CODES + 4
            and rows_compacted <= 16 * (CODES + 2)
        )
        assert max(rows_read.get(str(versions[0].parent), [0])) <= 2 * (CODES + 2)

    side_by_side(check)


def test_landing_writes_lines_exactly_once_and_logs_quarantined_records(
    spark, awkward_dir, tmp_path, caplog
):
    batches = make_out_of_order_batches(awkward_dir, "raw_topic")
    run_batches(
        spark, tmp_path, "raw_topic", landing.landing_job, batches[:2], batches[2:]
    )
    write_table(tmp_path, "raw_topic", [row for rows in batches for row in rows])
    expected = Counter(
        row["line_text"] for row in brute_force.raw_landing_job(str(tmp_path))
    )
    lines = collect_rows(read_landed(spark, f"{tmp_path}/output/lines"))
    assert (
        Counter(brute_force.canonicalize_json(line["line_text"]) for line in lines)
        == expected
    )
    logged_counts = re.findall(
        r"landing, batch \d: (\d+) records quarantined", caplog.text
    )
    assert sum(map(int, logged_counts)) == sum(map(len, batches)) - len(lines) > 0


def test_live_landing_flushes_every_minute_and_on_shutdown(
    spark, tmp_path, monkeypatch
):
    triggers = []
    original_trigger = DataStreamWriter.trigger
    stop_event = threading.Event()
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: triggers.append(kwargs)
        or original_trigger(self, **kwargs),
    )
    (tmp_path / "source").mkdir()
    stop_event.set()
    records = spark.readStream.schema(SCHEMAS["raw_topic"]).parquet(
        f"{tmp_path}/source"
    )
    landing.landing_job(records, f"{tmp_path}/output").run_live(
        f"{tmp_path}/progress", stop_event
    )
    assert triggers == [{"processingTime": "60 seconds"}, {"availableNow": True}]


def test_fanout_quarantines_and_logs_rejected_frames(
    spark, awkward_dir, tmp_path, caplog
):
    markets = read_table(spark, awkward_dir, "markets")
    tick = {
        "code": markets.first().code,
        "trade_price": 1,
        "trade_volume": 1,
        "timestamp": 1,
    }
    payloads = [
        json.dumps(tick),
        "{",
        None,
        *map(json.dumps, [{}, tick | {"code": "?"}, tick | {"timestamp": "1"}]),
    ]
    frames = [
        {"frame_id": frame_id, "payload": payload}
        for frame_id, payload in enumerate([*payloads, payloads[0]])
    ]

    def build_job(stream, output_dir):
        return fanout.fanout_job(
            stream, markets, FolderTopics(spark, f"{tmp_path}/topics"), output_dir
        )

    with caplog.at_level(logging.INFO, "tickwarden"):
        run_batches(
            spark, tmp_path, "feed_frames", build_job, [frames[:-1]], [frames[-1:]]
        )
    rejected = (
        spark.read.parquet(f"{tmp_path}/output/quarantine")
        .orderBy("frame_id")
        .select("payload", "reason")
    )
    assert rejected.collect() == list(
        zip(
            payloads[1:],
            ["malformed", "no_value", "bad_code", "unlisted", "incomplete"],
        )
    )
    assert len(list(tmp_path.glob("output/quarantine/batch=*"))) == 1
    assert (
        f"{RAW_TOPIC}, batch 0: 3 records quarantined, such as '{{}}' at 3 (bad_code)"
        in caplog.messages
    )
    assert (
        f"{NARROW_TOPIC}, batch 0: 2 records quarantined, such as {payloads[5]!r} at 5 (incomplete)"
        in caplog.text
    )
    assert (
        caplog.messages[-2]
        == f"{RAW_TOPIC}, batch 1: 4 delivered so far, the latest {payloads[0]!r}"
    )
    assert caplog.messages[-1].startswith(
        f"{NARROW_TOPIC}, batch 1: 2 delivered so far"
    )


@pytest.mark.parametrize("stage", [RAW_TOPIC, detection.DETECTOR_STAGE])
def test_failed_delivery_logs_warning_and_is_counted_only_after_retry(
    spark, awkward_dir, tmp_path, caplog, stage
):
    markets = read_table(spark, awkward_dir, "markets")
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    tick = json.dumps(
        {
            "code": markets.first().code,
            "trade_price": 1,
            "trade_volume": 1,
            "timestamp": 1,
        }
    )
    write_table(tmp_path, "feed_frames", [{"frame_id": 7, "payload": tick}])
    write_table(
        tmp_path,
        "narrow_topic",
        [{"record_offset": 7, "partition_no": 0, "record_value": tick.encode()}],
    )
    frames, records = (
        stream_table(spark, str(tmp_path), table)
        for table in ("feed_frames", "narrow_topic")
    )
    jobs = {
        RAW_TOPIC: fanout.fanout_job(frames, markets, topics, f"{tmp_path}/output"),
        detection.DETECTOR_STAGE: detection.detector_job(
            records, topics, f"{tmp_path}/output"
        ),
    }

    def failing_publish(*args, **kwargs):
        raise ConnectionError("the broker is away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the broker is away"
    ):
        patch.setattr(FolderTopics, "publish", failing_publish)
        jobs[stage].catch_up(f"{tmp_path}/progress")
    assert f"{stage}, batch 0: delivery of 1 records failed" in caplog.messages
    assert read_totals(spark, f"{tmp_path}/output", stage).collect() == [
        (stage, 0, 0, 0, 0, None, None)
    ]
    jobs[stage].catch_up(f"{tmp_path}/progress")
    assert read_totals(spark, f"{tmp_path}/output", stage).collect() == [
        (stage, 1, 1, 0, 0, 7, None)
    ]


def test_out_of_order_alerts_are_quarantined_with_warning(spark, tmp_path, caplog):
    first, second, third = make_minute_batches("alert_history", 3)
    run_batches(
        spark,
        tmp_path,
        "alert_history",
        episodes.episodes_job,
        [second, [*first, second[-1], *third]],
    )
    late_alerts = out_of_order_alerts_table(spark, f"{tmp_path}/output").read()
    assert sorted(row["alert_id"] for row in collect_rows(late_alerts)) == [
        row["alert_id"] for row in first
    ]
    assert f"{CODES} alerts came out of order" in caplog.text
