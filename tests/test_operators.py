"""Skew-handling operators: correctness of their results, and distribution of hot keys across tasks."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull, lit, spark_partition_id

from tests.brute_force import group_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tickwarden import settings
from tickwarden.functions.numbers import max_of, sum_of
from tickwarden.operators.blocks import (
    BLOCK,
    IS_OVERLAP,
    split_into_blocks,
    with_running_totals,
)
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup
from tickwarden.operators.order_statistics import order_statistics
from tickwarden.operators.scan import STATE, ordered_scan
from tickwarden.operators.series_products import (
    SLOTS_PER_SPAN,
    compute_pairwise_totals,
    find_tile_pairs,
)
from tickwarden.operators.time_ranges import AFTER, BEFORE, aggregate_time_ranges
from tickwarden.settings import configured


@pytest.fixture(scope="module")
def series() -> list[dict]:
    """Rows in `seq` order, skewed towards one key, with ids in widely separated clusters."""
    rng = random.Random(5)
    ids = accumulate(
        (rng.choices([1, 2**52], [200, 1])[0] for _ in range(20_000)), initial=-(2**62)
    )
    return [
        {
            "key": rng.choices(["busy", "quiet", ""], [80, 19, 1])[0],
            "seq": seq,
            "value": rng.randrange(-50, 50),
        }
        for seq in ids
    ]


@pytest.fixture(scope="module")
def frame(spark, series):
    return spark.createDataFrame(series, "key string, seq bigint, value bigint").cache()


def measure_grouping(df, max_group_rows: int) -> Grouping:
    with configured(df.sparkSession, {settings.MAX_GROUP_ROWS: max_group_rows}):
        return Grouping.measure(df, "key")


def test_skew_threshold_scales_with_rows_per_core_within_bounds(spark):
    cores = spark.sparkContext.defaultParallelism
    assert settings.skew_threshold_rows(spark, 1_000) == 100_000
    assert settings.skew_threshold_rows(spark, 200_000 * cores) == 300_000
    assert settings.skew_threshold_rows(spark, 10**12) == settings.max_group_rows(spark)


@pytest.mark.parametrize("overlap", [1, 7, 200])
def test_blocks_are_contiguous_bounded_and_overlap_preceding_rows(
    frame, series, overlap
):
    block_rows = collect_rows(
        split_into_blocks(frame, measure_grouping(frame, 4_000), ["seq"], overlap)
    )
    for key, rows in group_rows(series, lambda row: row["key"]).items():
        blocks = group_rows(
            (row for row in block_rows if row["key"] == key), lambda row: row[BLOCK]
        )
        seen_ids = []
        for block_id in sorted(blocks):
            overlap_ids = sorted(
                row["seq"] for row in blocks[block_id] if row[IS_OVERLAP]
            )
            owned_ids = sorted(
                row["seq"] for row in blocks[block_id] if not row[IS_OVERLAP]
            )
            assert len(owned_ids) < 2_000
            if block_id and owned_ids:
                assert (
                    len(overlap_ids) >= overlap
                    and overlap_ids == seen_ids[-len(overlap_ids) :]
                )
            seen_ids += owned_ids
        assert seen_ids == [row["seq"] for row in rows]


def test_running_totals_carry_across_blocks(frame, series):
    aggregations = {"total": sum_of("value"), "peak": max_of("value")}
    expected = []
    for rows in group_rows(series, lambda row: row["key"]).values():
        values = [row["value"] for row in rows]
        preceding_totals = zip(
            rows, [None, *accumulate(values)], [None, *accumulate(values, max)]
        )
        expected += [
            row | {"total": total, "peak": peak}
            for row, total, peak in preceding_totals
        ]
    assert_same_rows(
        collect_rows(
            with_running_totals(
                frame, measure_grouping(frame, 300), ["seq"], aggregations
            )
        ),
        expected,
    )


def test_physical_plan_stays_small_for_trillions_of_rows(frame, series):
    huge_grouping = Grouping(
        ("key",), total_rows=3 * 10**12, largest_group=10**12, busy_rows=10**6
    )
    running_counts = with_running_totals(
        frame, huge_grouping, ["seq"], {"earlier": sum_of(lit(1))}
    )
    assert len(get_physical_plan(running_counts)) < 100_000
    assert running_counts.filter(isnotnull("earlier")).count() == len(series) - 3


def test_ordered_scan_is_exact_when_every_speculative_state_is_wrong(
    spark, frame, series
):
    def running_sum(state, batch):
        sums = (state[0][0] if state else 0.0) + np.cumsum(
            batch["value"].to_numpy() + 100
        )
        return [sums[-1:]], np.arange(len(batch)), {"total": sums}

    initial_states = spark.createDataFrame(
        [("busy", [[0.5]]), ("absent", [[7.0]])],
        f"key string, {STATE} array<array<double>>",
    )
    scan = ordered_scan(
        frame,
        measure_grouping(frame, 15_000),
        ["seq"],
        running_sum,
        "total double",
        run_up=2_000,
        start=initial_states,
    )
    totals = Counter(busy=0.5, absent=7.0)
    expected = []
    for row in series:
        totals[row["key"]] += row["value"] + 100.0
        expected.append(row | {"total": totals[row["key"]]})
    assert_same_rows(collect_rows(scan.rows), expected)
    assert {
        row["key"]: row[STATE][0][0] for row in collect_rows(scan.final_states)
    } == totals


@pytest.mark.parametrize("max_group_rows", [20, 10_000])
def test_order_statistics_are_exact_for_any_distribution(spark, max_group_rows):
    rng = random.Random(11)
    samples = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(1_001)
        ],
        "tight": [1 + rng.randrange(500) * 2.0**-52 for _ in range(2_000)],
        "nested": [1 + 2.0 ** -rng.uniform(8, 30) for _ in range(1_000)],
        "repeated": [
            rng.choices([0.0, -0.0, 5e-324, rng.random()], [3, 3, 1, 5])[0]
            for _ in range(1_500)
        ],
        "single": [4.0],
    }

    def compute_stats(values):
        return *values.median_and_mad(), values.at_rank(1 + values.size // 3)

    df = spark.createDataFrame(
        [(key, value) for key in samples for value in samples[key]],
        "key string, value double",
    )
    stats_schema = "median double, mad double, third double"
    actual = collect_rows(
        order_statistics(
            df,
            measure_grouping(df, max_group_rows),
            "value",
            compute_stats,
            stats_schema,
        )
    )
    assert len(actual) == len(samples)
    for row in actual:
        values = samples[row["key"]]
        median = statistics.median(values)
        assert (row["median"], row["mad"]) == (
            median,
            statistics.median(abs(value - median) for value in values),
        )
        assert row["third"] == sorted(values)[len(values) // 3]


def test_order_statistics_preserve_64_bit_integer_precision(frame, series):
    actual = order_statistics(
        frame,
        measure_grouping(frame, 50),
        "seq",
        lambda ids: [ids.at_rank(100)],
        "hundredth bigint",
    )
    rows_by_key = group_rows(series, lambda row: row["key"])
    assert dict(actual.collect()) == {
        key: rows[99]["seq"] for key, rows in rows_by_key.items()
    }


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1 << 20, True), (0, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, frame, series, max_bytes, is_broadcast
):
    labels = {"busy": 1, "": 2, "absent": 3}
    with configured(
        spark,
        {
            settings.MAX_BROADCAST_BYTES: max_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = join_lookup(
            frame,
            spark.createDataFrame(labels.items(), "key string, label int"),
            ["key"],
            "left",
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
        assert_same_rows(
            collect_rows(joined),
            [row | {"label": labels.get(row["key"])} for row in series],
        )


def test_large_lookup_join_salts_only_hot_keys(spark, frame, series):
    limits = {
        settings.MAX_BROADCAST_BYTES: 0,
        settings.MAX_GROUP_ROWS: 4_000,
        "spark.sql.shuffle.partitions": 32,
    }
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, limits | shuffle_join_conf):
        joined = join_lookup(frame, frame.select("key").distinct(), ["key"])
        rows_by_key = group_rows(
            collect_rows(joined.withColumn("task", spark_partition_id())),
            lambda row: row["key"],
        )
    task_counts = {
        key: len({row["task"] for row in rows}) for key, rows in rows_by_key.items()
    }
    assert (
        sum(map(len, rows_by_key.values())) == len(series)
        and task_counts["busy"] > 1
        and task_counts["quiet"] == task_counts[""] == 1
    )


def test_time_ranges_include_outer_bound_and_exclude_current_timestamp(spark):
    rng = random.Random(2)
    events = [("key", rng.randrange(-60, 60), rng.randrange(100)) for _ in range(90)]
    df = spark.createDataFrame(events, "key string, time bigint, value bigint")

    def sum_between(start: int, end: int) -> int | None:
        values = [value for _, time, value in events if start <= time <= end]
        return sum(values) if values else None

    expected = [
        {
            "key": "key",
            "time": t,
            "x": sum_between(t, t),
            "x_before": sum_between(t - 7, t - 1),
            "x_after": sum_between(t + 1, t + 7),
        }
        for t in {time for _, time, _ in events}
    ]
    actual = aggregate_time_ranges(
        df, ["key"], "time", 7, {"x": sum_of("value")}, [BEFORE, AFTER]
    )
    assert_same_rows(collect_rows(actual), expected)


def test_pairwise_totals_count_each_pair_once_across_tiles(spark):
    rng = random.Random(4)
    slots = {
        f"code-{i}": {rng.randrange(-8, 8) * SLOTS_PER_SPAN // 5 for _ in range(6)}
        for i in range(30)
    }
    rows = [(code, slot, 1.0) for code in slots for slot in slots[code]]
    df = spark.createDataFrame(rows, "code string, slot bigint, value double")
    actual = compute_pairwise_totals(
        df, lambda totals: totals["shared"] >= 0, codes_per_tile=4
    )
    pairs = [(a, b) for a, b in combinations(sorted(slots), 2) if slots[a] & slots[b]]
    assert sorted(actual.collect()) == [
        (a, b, len(slots[a]), len(slots[b]), len(slots[a] & slots[b])) for a, b in pairs
    ]


def test_tiles_without_shared_slots_are_not_paired(spark):
    series = [(0, 0, [1, 2]), (0, 1, [2, 3]), (0, 2, [4]), (1, 2, [1])]
    tile_pairs = find_tile_pairs(
        spark.createDataFrame(series, "span bigint, tile int, offsets array<bigint>")
    )
    assert tile_pairs.filter("tile < partner").collect() == [(0, 0, 1)]
