"""Pre-evaluation must shrink a hot key's stateful task input without changing alerts, for any id or volume pattern."""

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, collect_rows
from tickwarden import settings
from tickwarden.detector.batch import detect_alerts
from tickwarden.detector.rules import Limits
from tickwarden.detector.stream import detect_in_stream, pre_evaluate_ticks
from tickwarden.operators.arrow_batches import deserialize_batch
from tickwarden.operators.keyed_state import range_partition, build_serialized_chunks
from tickwarden.sources.replay import replay
from tickwarden.streaming.job import Stage, StreamJob, to_parquet

TICK_COUNT = 40_000
NORMAL_VOLUME_EXPR = "1 + pmod(hash(id), 100) / 100"
# Maps each code to its (seq, volume) SQL expressions.
STREAM_SCENARIOS = {
    "sparse ids": ("id * 128", NORMAL_VOLUME_EXPR),
    "clustered ids": ("id + shiftleft(id div 7, 40)", NORMAL_VOLUME_EXPR),
    "halted": ("id", f"if(id < 500, {NORMAL_VOLUME_EXPR}, 0)"),
    "a spike every 40 ticks": ("id", f"if(id % 40 = 0, 30, {NORMAL_VOLUME_EXPR})"),
}
# With a negative mean, every volume is a spike. These ticks all alert against a baseline no chunk can infer locally.
FROZEN_BASELINE_SCENARIO = ("id", f"if(id < 500, -100 - ({NORMAL_VOLUME_EXPR}), -1)")


def create_ticks_df(
    spark, code: str, seq_expr: str, volume_expr: str, count: int = TICK_COUNT
) -> DataFrame:
    price_expr = "if(id % 5000 = 4999, 103D, 100D)"
    columns = (
        f"{seq_expr} AS seq",
        f"'{code}' AS code",
        f"{price_expr} AS trade_price",
        f"double({volume_expr}) AS trade_volume",
    )
    return spark.range(count).selectExpr(*columns)


@pytest.mark.parametrize("code", STREAM_SCENARIOS)
def test_pre_evaluation_bounds_hot_key_task_input(spark, code):
    ticks_df = create_ticks_df(spark, code, *STREAM_SCENARIOS[code])
    pre_evaluators = (
        lambda chunk, guess=guess: pre_evaluate_ticks(chunk, Limits(), guess=guess)
        for guess in (False, True)
    )
    with settings.configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        chunks = collect_rows(
            build_serialized_chunks(
                range_partition(ticks_df, ["code"], ["seq"]),
                ["code"],
                ["seq"],
                *pre_evaluators,
            )
        )
    assert len(chunks) == 8
    assert (
        sum(len(deserialize_batch(chunk["_rows"])) for chunk in chunks)
        < TICK_COUNT / 40 + 8 * 300
    )
    assert sum(len(chunk["_spare"] or b"") for chunk in chunks) <= (
        4 * TICK_COUNT if code == "halted" else 0
    )


def test_streaming_alerts_match_batch_even_when_speculation_fails(spark, tmp_path):
    ticks_df = create_ticks_df(spark, "frozen", *FROZEN_BASELINE_SCENARIO, count=30_000)
    for code, scenario in STREAM_SCENARIOS.items():
        ticks_df = ticks_df.union(create_ticks_df(spark, code, *scenario))
    with settings.configured(spark, {settings.MAX_GROUP_ROWS: 5_000}):
        alerts_df = detect_in_stream(
            replay(ticks_df, ["seq"], f"{tmp_path}/input"), ["seq"]
        )
    StreamJob(
        spark, [Stage("busy", to_parquet(alerts_df, f"{tmp_path}/alerts"))]
    ).catch_up(f"{tmp_path}/progress")
    expected = collect_rows(detect_alerts(ticks_df))
    assert sum(alert["code"] == "frozen" for alert in expected) > 29_000
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/alerts")), expected)
