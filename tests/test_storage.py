"""Tests for idempotent table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tickwarden.settings import configured
from tickwarden.sources.tables import stream_table
from tickwarden.storage.files import Location
from tickwarden.storage.scratch import (
    CHECKPOINT_DIR,
    new_scratch_path,
    scratch_scope,
    stage,
)
from tickwarden.storage.tables import AppendTable, VersionedTable
from tickwarden.streaming import market_tables

SCHEMA = "day int, amount bigint"


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), partition_by="day")
    assert table.read(if_new=SCHEMA).isEmpty()
    assert table.append(spark.createDataFrame([(1, 10), (2, 20)], SCHEMA), 0)
    assert table.append(
        spark.createDataFrame([(1, 30)], SCHEMA), 1, notes={"through": 7}
    )
    assert not table.append(spark.createDataFrame([(1, 30)], SCHEMA), 1)
    assert collect_sorted_tuples(table.read()) == [(1, 10), (1, 30), (2, 20)]
    assert collect_sorted_tuples(table.read(buckets=[2, 9])) == [(2, 20)]
    assert table.notes() == {"through": 7}


def test_replace_partitions_preserves_other_partitions_and_old_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.replace(spark.createDataFrame([(1, 10), (None, 20)], SCHEMA))
    first_version = table.read()
    table.replace_partitions(spark.createDataFrame([(1, 11), (3, 30)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, 11), (3, 30), (None, 20)]
    assert table.superseded() == []

    table.replace(spark.createDataFrame([(4, 40)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(4, 40)]
    assert len(table.superseded()) == 2
    assert collect_sorted_tuples(first_version) == [(1, 10), (None, 20)]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").sum("amount").toDF("day", "amount")

    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.upsert(spark.createDataFrame([(1, 10), (2, 20)], SCHEMA), sum_by_day, 0)
    for _ in range(2):
        table.upsert(spark.createDataFrame([(2, 5)], SCHEMA), sum_by_day, 1)
    assert collect_sorted_tuples(table.read()) == [(1, 10), (2, 25)]
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("version=*1/day=*")
    ] == ["day=2"]


def test_active_writer_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1), 0)
    monkeypatch.setattr(Location, "last_name", None)
    for batch_id in (1, 2):
        table.append(spark.range(1), batch_id, notes={"through": batch_id})
        assert (table.latest(), table.notes()) == (batch_id, {"through": batch_id})


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_job_with_different_checkpoint_raises_instead_of_skipping_batches(
    spark, awkward_dir, tmp_path
):
    job = market_tables.quotes_job(
        stream_table(spark, awkward_dir, "raw_topic"), f"{tmp_path}/output"
    )
    job.catch_up(f"{tmp_path}/progress")
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        job.catch_up(f"{tmp_path}/other-progress")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR: tmp_path}):
            staged = stage(spark.range(3), "numbers")
    assert staged.count() == 3
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path)
        for file in staged.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    before = stage(spark.range(3), "before")
    with scratch_scope(spark):
        within = stage(before, "within")
    after = stage(before, "after")
    exists = [
        Path(table.inputFiles()[0].removeprefix("file://")).exists()
        for table in (before, within, after)
    ]
    assert exists == [True, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
