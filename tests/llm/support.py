"""Shared test data builders and brute-force reference implementations for the corpus tests. All text is synthetic."""

import random
from collections.abc import Callable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan
from tickwarden.llm.corpus import SCHEMAS
from tickwarden.sources.tables import table_path

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row doc_key kept keep_id group_size recipe spans score size digest serial node root part ids count term license "
    "n_links component_id removed weight piece _salt"
).split()


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns whose names collide with the operators' own."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    conflicting_columns = {
        name: lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    }
    return (
        spark.createDataFrame(table, struct_type)
        .coalesce(3)
        .withColumns(conflicting_columns)
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from random alphabetic words, with occasional full stops."""
    rng = random.Random(seed)
    words = (
        "w" + "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    return sort_nulls_last(tuple(row) for row in df.select(*columns).collect())


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def find_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest non-null id in each index's connected component, or None if there is none."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labelled_ids = [
        (label, node_id) for label, node_id in zip(labels, ids) if node_id is not None
    ]
    return [
        min(
            (node_id for label, node_id in labelled_ids if label == component),
            default=None,
        )
        for component in labels
    ]


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [
        operator
        for operator in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
        if operator in plan
    ]
