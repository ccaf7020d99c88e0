"""A stateful scan over each key's ordered rows, for recurrences that no window frame can express.

A hot key is split into blocks that run in parallel. Each block estimates its initial state by
warming up on an overlap with the previous block; the alert rules depend mostly on recent rows, so
the estimate is nearly always correct. It is still validated: every initial state is compared with
the previous block's final state, and mismatched blocks are rerun from that state until all are
consistent. The result is the same as a single sequential pass over the key.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    forall,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden import settings
from tickwarden.operators.arrow_batches import split_by_key, append_columns
from tickwarden.operators.blocks import BLOCK, IS_OVERLAP, split_into_blocks
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

State = Sequence[np.ndarray]
# (state or None, the key's next batch) -> (new state, indices of the rows to emit, their new columns)
StepFn = Callable[
    [State | None, pa.RecordBatch], tuple[State, np.ndarray, Mapping[str, Sequence]]
]

STATE = "state"
SCANNED_ROWS = "scanned_rows"
_ENTRY_STATE = "_entry_state"
_SUMMARY_FIELDS = f"{SCANNED_ROWS} bigint, {_ENTRY_STATE} array<array<double>>, {STATE} array<array<double>>"

# A row's role in its block: a supplied initial state, a warm-up row for estimating that state, or a regular row.
_ROLE = "_role"
_SEED, _OVERLAP, _OWN = range(3)


@dataclass(frozen=True)
class Scan:
    """The result of `ordered_scan`: the emitted rows, plus one summary row after each block."""

    output: DataFrame
    grouping: Grouping
    input_columns: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The emitted rows, with both the input columns and the added columns."""
        return _select_output_rows(self.output)

    @property
    def final_states(self) -> DataFrame:
        """Each key's last input row (nulls if it had only an initial state), `STATE` and `SCANNED_ROWS`."""
        keys = self.grouping.keys
        summaries = _select_block_summaries(self.output)
        value_cols = [*(name for name in self.input_columns if name not in keys), STATE]
        if not self.grouping.needs_split:
            return summaries.select(*keys, *value_cols, SCANNED_ROWS)
        return (
            summaries.groupBy(*keys)
            .agg(
                max_by(struct(*value_cols), BLOCK).alias("last"),
                F.sum(SCANNED_ROWS).alias(SCANNED_ROWS),
            )
            .select(*keys, "last.*", SCANNED_ROWS)
        )

    def computed_once(self) -> "Scan":
        """Return this scan materialized in a scratch table, for callers that use both the rows and the states."""
        return (
            self
            if self.grouping.needs_split
            else replace(self, output=_materialize_scan(self.output))
        )


def ordered_scan(
    df: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    step_fn: StepFn,
    added_fields: str,
    *,
    run_up: int,
    start: DataFrame | None = None,
    tolerance: float = 0.0,
) -> Scan:
    """Run `step_fn` over each key's rows sorted by `order_by`, one Arrow batch at a time.

    `added_fields` is the DDL schema of the columns that `step_fn` adds. `start` holds keys and their
    initial `STATE`. `run_up` is the approximate number of warm-up rows a block needs to estimate its
    state, and `tolerance` is the maximum relative error allowed in that estimate.
    """
    scanner = _BlockScanner(grouping.keys, order_by, step_fn, added_fields)
    blocks = _build_scan_blocks(df, grouping, order_by, run_up, roughly=True)
    seeds = (
        None
        if start is None
        else start.selectExpr(*grouping.keys, f"0L AS {BLOCK}", STATE)
    )
    output = scanner.run(blocks, seeds)
    if grouping.needs_split:
        output = _rerun_inconsistent_blocks(
            _materialize_scan(output),
            blocks.where(col(_ROLE) == _OWN),
            scanner,
            tolerance,
        )
    return Scan(output, grouping, df.columns)


def trailing_scan(
    df: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    step_fn: StepFn,
    added_fields: str,
    *,
    depth: int,
) -> DataFrame:
    """Return the rows of an `ordered_scan` whose state depends only on the last `depth` rows, so warm-up is exact."""
    blocks = _build_scan_blocks(df, grouping, order_by, depth, roughly=False)
    return _select_output_rows(
        _BlockScanner(grouping.keys, order_by, step_fn, added_fields).run(blocks, None)
    )


@dataclass(frozen=True)
class _BlockScanner:
    keys: Sequence[str]
    order: Sequence[str]
    step: StepFn
    added_fields: str

    def run(self, blocks: DataFrame, seeds: DataFrame | None) -> DataFrame:
        """Sort each block and apply the step function to it. A task holds one Arrow batch at a time."""
        block_keys = [*self.keys, BLOCK]
        step_fn = self.step
        passthrough_schema = StructType(
            [field for field in blocks.schema if field.name != _ROLE]
        ).toNullable()
        added_schema = StructType.fromDDL(f"{self.added_fields}, {_SUMMARY_FIELDS}")
        passthrough_cols = passthrough_schema.names
        added_arrow_schema = to_arrow_schema(added_schema)

        def scan_block(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entry_state, state, num_rows = None, None, 0
            for chunk in chunks:
                role = chunk[_ROLE][0].as_py()
                if role == _SEED:
                    entry_state = state = [
                        np.array(part, dtype=float) for part in chunk[STATE][0].as_py()
                    ]
                elif role == _OVERLAP:
                    entry_state = state = step_fn(state, chunk)[0]
                else:
                    state, indices, values = step_fn(state, chunk)
                    num_rows += len(chunk)
                    if len(indices):
                        yield append_columns(
                            chunk.select(passthrough_cols).take(indices),
                            added_arrow_schema,
                            values,
                        )
            # An overlap with no rows after it is at the end of its key and does not form a block.
            if role != _OVERLAP:
                summary = {
                    SCANNED_ROWS: [num_rows],
                    _ENTRY_STATE: [entry_state and list(entry_state)],
                    STATE: [list(state)],
                }
                yield append_columns(
                    chunk.select(passthrough_cols).take([len(chunk) - 1]),
                    added_arrow_schema,
                    summary,
                )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in split_by_key(batch, [*block_keys, _ROLE])
            )
            for _, block in groupby(
                chunks, key=lambda chunk: [chunk[name][0] for name in block_keys]
            ):
                yield from scan_block(block)

        if seeds is not None:
            # Non-seed rows get an empty state, since Arrow's writer takes quadratic time on consecutive null arrays.
            blocks = blocks.withColumn(
                STATE, array().cast(added_schema[STATE].dataType)
            )
            blocks = blocks.unionByName(
                seeds.withColumn(_ROLE, lit(_SEED)), allowMissingColumns=True
            )
        # Seed rows have nulls in the ordering columns, so they sort first.
        sorted_df = blocks.repartition(*block_keys).sortWithinPartitions(
            *block_keys, *self.order
        )
        return sorted_df.mapInArrow(
            scan_partition, StructType([*passthrough_schema, *added_schema])
        )


def _build_scan_blocks(
    df: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    overlap: int,
    *,
    roughly: bool,
) -> DataFrame:
    if not grouping.needs_split:
        return df.selectExpr("*", f"0L AS {BLOCK}", f"{_OWN} AS {_ROLE}")
    role = when(col(IS_OVERLAP), _OVERLAP).otherwise(_OWN)
    return (
        split_into_blocks(df, grouping, order_by, overlap, roughly=roughly)
        .withColumn(_ROLE, role)
        .drop(IS_OVERLAP)
    )


def _materialize_scan(output: DataFrame) -> DataFrame:
    spark = output.sparkSession
    with settings.configured(
        spark, settings.get_unset_defaults(spark, settings.UNLIMITED_ARROW_BATCH_CONF)
    ):
        return stage(output, "scan")


def _select_output_rows(output: DataFrame) -> DataFrame:
    return output.where(isnull(SCANNED_ROWS)).drop(
        BLOCK, SCANNED_ROWS, _ENTRY_STATE, STATE
    )


def _select_block_summaries(output: DataFrame) -> DataFrame:
    return output.where(isnotnull(SCANNED_ROWS))


def _rerun_inconsistent_blocks(
    initial_df: DataFrame, blocks: DataFrame, scanner: _BlockScanner, tolerance: float
) -> DataFrame:
    """Rerun blocks until each starts from its predecessor's final state. Every pass fixes each key's first mismatch."""
    block_keys = [*scanner.keys, BLOCK]

    def upsert_blocks(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            _select_block_summaries(updates_df).select(*block_keys),
            block_keys,
            "left_anti",
        )
        return updates_df.unionByName(unchanged_df)

    previous_state = lag(STATE).over(Window.partitionBy(*scanner.keys).orderBy(BLOCK))
    is_mismatch = (col(BLOCK) > 0) & ~_states_match(
        col(_ENTRY_STATE), col(STATE), tolerance
    )
    output, corrections = initial_df, None
    for iteration in count():
        boundaries = _select_block_summaries(output).select(
            *block_keys, _ENTRY_STATE, previous_state.alias(STATE)
        )
        mismatches = boundaries.where(is_mismatch).drop(_ENTRY_STATE)
        if mismatches.isEmpty():
            return output
        mismatches = stage(mismatches, "wrong-guesses")
        if iteration == 1:
            # Mismatches left after one pass tend to need many more, so stage only the blocks they can affect.
            first_mismatch = mismatches.groupBy(*scanner.keys).agg(
                F.min(BLOCK).alias("_first")
            )
            affected_blocks = join_lookup(blocks, first_mismatch, scanner.keys).where(
                col(BLOCK) >= col("_first")
            )
            blocks = stage(affected_blocks.drop("_first"), "doubtful-blocks")
        rerun_df = _materialize_scan(
            scanner.run(
                blocks.join(mismatches.select(*block_keys), block_keys, "left_semi"),
                mismatches,
            )
        )
        corrections = (
            rerun_df
            if corrections is None
            else stage(upsert_blocks(corrections, rerun_df), "repairs")
        )
        output = upsert_blocks(initial_df, corrections).select(*initial_df.columns)


def _states_match(actual: Column, expected: Column, tolerance: float) -> Column:
    if not tolerance:
        return actual.eqNullSafe(expected)

    def is_close(a: Column, b: Column) -> Column:
        return (a == b) | (F.abs(a - b) <= tolerance * F.abs(b))

    return forall(
        zip_with(flatten(actual), flatten(expected), is_close), lambda x: x
    ).eqNullSafe(True)
