"""Parquet tables with atomic, idempotent writes.

Each write goes to a hidden staging directory and is committed by a single rename to a numbered one. An
interrupted write leaves the table unchanged, and a write whose commit ID already exists is skipped.
Nothing is ever deleted. A table supports one writer at a time and, like Spark's streaming checkpoints,
requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickwarden.storage.files import Location

_MANIFEST = "_manifest.json"
# Spark sets this within `foreachBatch`. It is stable for as long as the query keeps its checkpoint.
_QUERY_ID = "sql.streaming.queryId"
# Accumulated changes are compacted at these version intervals, so no row is written more than three times.
_COMPACTION_SPANS = (16, 256)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def get_partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a partition column, such as `day_bucket`, formatted as in directory names."""
    return [
        row[column]
        for row in rows.select(col(column).cast("string")).distinct().collect()
    ]


class _ManifestTable:
    """Base class for tables stored as `<label>=<commit_id>` directories, each with a small manifest."""

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.partition_by = partition_by
        self.file_format = file_format
        self._committed: int | None = None

    def latest(self) -> int:
        """Return the latest commit ID, or -1 for a new table. A writer caches its last ID to avoid a full listing."""
        if (
            self._committed is not None
            and not (self.root / self._name(self._committed + 1)).exists()
        ):
            return self._committed
        name = self.root.last_name(f"{self.label}=*")
        return -1 if name is None else int(name.partition("=")[2])

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        return self._manifest().get("notes", {})

    def in_few_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows so that small partitions produce one file and large ones are split across tasks."""
        return rows.hint("rebalance", self.partition_by)

    def _name(self, commit_id: int) -> str:
        return f"{self.label}={commit_id:012d}"

    def _check_writer(self, commit_id: int) -> None:
        """Raise if another writer made this commit. Its IDs refer to different data, so skipping would be unsafe."""
        if self._manifest(commit_id)["writer"] != self._writer():
            raise ValueError(
                f"{self.root.path} was written by another job, or with another progress folder"
            )

    def _writer(self) -> str | None:
        return self.spark.sparkContext.getLocalProperty(_QUERY_ID)

    def _manifest(self, commit_id: int | None = None) -> dict:
        commit_id = self.latest() if commit_id is None else commit_id
        return (
            {}
            if commit_id < 0
            else json.loads(
                (self.root / f"{self._name(commit_id)}/{_MANIFEST}").read_text()
            )
        )

    def _write_hidden(self, rows: DataFrame) -> Location:
        staging_dir = self.root / f"_writing-{uuid.uuid4().hex}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.save(staging_dir.path, self.file_format, partitionBy=self.partition_by)
        return staging_dir

    def _commit(
        self, staging_dir: Location, commit_id: int, schema: StructType, **extra
    ) -> None:
        (staging_dir / _MANIFEST).write_text(
            json.dumps(
                {"schema": schema.jsonValue(), "writer": self._writer(), **extra}
            )
        )
        staging_dir.rename_to(self.root / self._name(commit_id))
        self._committed = (
            self.latest()
            if self._committed is None
            else max(commit_id, self._committed)
        )

    def _read(
        self, manifest: dict, subdirs: list[str], if_new: StructType | str | None
    ) -> DataFrame:
        if not manifest and if_new is None:
            raise FileNotFoundError(f"nothing has been written to {self.root.path}")
        schema = StructType.fromJson(manifest["schema"]) if manifest else if_new
        if not subdirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.load(
            [f"{self.root.path}/{subdir}" for subdir in subdirs], self.file_format
        ).select(*schema.names)


class AppendTable(_ManifestTable):
    """An append-only table of numbered batches. Any reader of its file format can read the directory directly."""

    label = "batch"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed."""
        exists = (self.root / self._name(batch_id)).exists()
        if exists:
            self._check_writer(batch_id)
        return exists

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        *,
        notes: dict | None = None,
        ordered: bool = False,
    ) -> bool:
        """Append a batch, or return False if it exists. With `ordered`, streams read its files in partition order."""
        if self.has(batch_id):
            return False
        staging_dir = self._write_hidden(rows)
        if ordered:
            staging_dir.stamp_in_order("*/part-*" if self.partition_by else "part-*")
        self._commit(staging_dir, batch_id, rows.schema, notes=notes or {})
        return True

    def read(
        self,
        *,
        buckets: Collection | None = None,
        if_new: StructType | str | None = None,
    ) -> DataFrame:
        """Read all rows, or the partitions in `buckets`. A new table reads as empty if `if_new` gives its schema."""
        if buckets is None:
            manifest = self._manifest()
            return self._read(manifest, [""] if manifest else [], if_new)
        pattern = (
            f"{self.label}=*/{self.partition_by}={{{','.join(map(str, buckets))}}}"
        )
        return self._read(
            self._manifest(), [pattern] if self.root.last_name(pattern) else [], if_new
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._read(self._manifest(batch_id), [self._name(batch_id)], None)


class VersionedTable(_ManifestTable):
    """A table that supports overwrites and upserts. The latest manifest lists the current snapshot's directories."""

    label = "version"

    def has(self, version: int) -> bool:
        """Return whether the version is already committed."""
        latest = self.latest()
        if 0 <= version <= latest:
            self._check_writer(latest)
        return version <= latest

    def replace(
        self, rows: DataFrame, *, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the whole table, unless `version` is already committed."""
        self._write_version(rows, version, notes, kept={})

    def replace_partitions(
        self, rows: DataFrame, *, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write_version(
            rows, version, notes, kept=self._manifest().get("folders", {})
        )

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        version: int,
        *,
        notes: dict | None = None,
    ) -> None:
        """Upsert changes by applying `merge` to their union with the existing rows of the affected partitions."""
        if self.has(version):
            return
        if self.latest() < 0:
            self.replace(merge(changes), version=version, notes=notes)
            return
        with cached(changes):
            buckets = (
                get_partition_values(changes, self.partition_by)
                if self.partition_by
                else None
            )
            existing_df = self.read(buckets=buckets, if_new=changes.schema)
            merged_df = merge(existing_df.select(*changes.columns).unionByName(changes))
            self.replace_partitions(merged_df, version=version, notes=notes)

    def accumulate(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        version: int,
        *,
        notes: dict | None = None,
    ) -> None:
        """Append changes for readers to `merge` (merge-on-read), periodically compacting recent versions.

        Unlike `upsert`, the cost scales with the size of the changes rather than of the affected partitions.
        """
        if self.has(version):
            return
        manifest = self._manifest()
        span = max(
            (span for span in _COMPACTION_SPANS if (version + 1) % span == 0), default=1
        )
        subdirs = manifest.get("folders", {}).values()
        cutoff = self._name(version + 1 - span)
        if dirs_to_compact := [subdir for subdir in subdirs if subdir >= cutoff]:
            changes = merge(
                self._read(manifest, dirs_to_compact, None).unionByName(changes)
            )
        self._write_version(
            changes,
            version,
            notes,
            kept={subdir: subdir for subdir in subdirs if subdir < cutoff},
        )

    def read(
        self,
        *,
        buckets: Collection | None = None,
        if_new: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or only the partitions in `buckets`. See `AppendTable.read` for `if_new`."""
        manifest = self._manifest()
        subdirs = manifest.get("folders", {})
        suffixes = (
            ""
            if buckets is None
            else tuple(f"/{self._partition_name(bucket)}" for bucket in buckets)
        )
        return self._read(
            manifest,
            [subdir for subdir in subdirs.values() if subdir.endswith(suffixes)],
            if_new,
        )

    def superseded(self) -> list[str]:
        """Return the version directories that are no longer referenced, for a retention policy to expire."""
        versions = self.root.names(f"{self.label}=*")[:-1]
        active_versions = {
            subdir.partition("/")[0]
            for subdir in self._manifest().get("folders", {}).values()
        }
        return [
            f"{self.root.path}/{name}"
            for name in versions
            if name not in active_versions
        ]

    def _partition_name(self, bucket: object) -> str:
        return f"{self.partition_by}={'__HIVE_DEFAULT_PARTITION__' if bucket is None else bucket}"

    def _write_version(
        self,
        rows: DataFrame,
        version: int | None,
        notes: dict | None,
        kept: dict[str, str],
    ) -> None:
        if version is None:
            version = self.latest() + 1
        elif self.has(version):
            return
        staging_dir = self._write_hidden(rows)
        if self.partition_by:
            new_dirs = {
                name: f"{self._name(version)}/{name}"
                for name in staging_dir.names(f"{self.partition_by}=*")
            }
        else:
            new_dirs = {"": self._name(version)}
        self._commit(
            staging_dir,
            version,
            rows.schema,
            notes=notes or {},
            folders=kept | new_dirs,
        )
