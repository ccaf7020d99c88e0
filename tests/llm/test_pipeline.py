"""The email address in these test documents is synthetic."""

import numpy as np
from pyspark.sql.functions import collect_set
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_text,
    run_corpus_sql,
    to_sorted_tuples,
)
from tests.llm.test_packing import assert_contiguous
from tickwarden.llm import queries
from tickwarden.llm.corpus import SCHEMAS
from tickwarden.llm.tokenizer import resolve_tokenizer_path


def iter_stage_results(spark, docs_df, data_dir, output_dir):
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        yield docs_df


def test_each_stage_produces_expected_output_for_edge_cases(
    spark, sample_dir, tmp_path
):
    toxic_text_sql = "SELECT string_agg(text, ' ') AS text FROM documents JOIN labels USING (doc_id) WHERE toxic = 1"
    texts = {
        1: run_corpus_sql(sample_dir, toxic_text_sql)[0]["text"],
        2: generate_text(1, 50_000),
        3: generate_text(1, 50_000).replace(" ", "\n"),
        4: generate_text(1, 50_000) + " and a little more",
        5: "write to ann@x.org",
        6: None,
        7: "",
        None: "without an id",
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    *filtered_dfs, packed_df = iter_stage_results(
        spark,
        create_df(spark, [*rows, rows[4]], SCHEMAS["documents"]),
        sample_dir,
        tmp_path,
    )
    assert [
        [doc_id for (doc_id,) in to_sorted_tuples(df, "doc_id")] for df in filtered_dfs
    ] == [
        [2, 3, 4, 5, 5, 6, 7, None],
        [2, 4, 5, 6, None],
        [2, 5, 6, None],
        [2, 5, 6, None],
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in filtered_dfs
    )
    assert tuple(filtered_dfs[-1].filter("doc_id = 5").first()) == (
        5,
        "write to [EMAIL]",
        None,
        "web",
        16,
    )
    assert to_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (2,),
        (5,),
        (6,),
        (None,),
    ]
    assert_contiguous(packed_df, 2048)


def test_written_sequences_contain_tokens_in_manifest_order(spark, tmp_path):
    texts = {
        1: generate_text(1, 1000),
        2: "write to [EMAIL]",
        3: None,
        None: "without an id",
    }
    docs_df = create_documents_df(spark, list(texts.items()))
    docs_df.write.parquet(f"{tmp_path}/pii")
    queries.packing_manifest(docs_df).write.parquet(f"{tmp_path}/packing")
    corpus_pipeline.write_sequences(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = {}
    for piece in spark.read.parquet(f"{tmp_path}/packing").orderBy("offset").collect():
        ids = [
            *tokenizer.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        expected.setdefault(piece.sequence_id, []).extend(
            ids[piece.start : piece.start + piece.length]
        )
    written_rows = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in written_rows
    } == expected
    assert len(written_rows) == len(expected) > 1


def test_every_stage_handles_empty_input(spark, data_root, tmp_path):
    results = iter_stage_results(
        spark,
        create_df(spark, [], SCHEMAS["documents"]),
        str(data_root / "sf0.001"),
        tmp_path,
    )
    assert [df.count() for df in results] == [0] * 5


def test_pipeline_packs_one_non_toxic_document_per_component(spark, sample_dir):
    packed_ids = set(
        corpus_pipeline.run(spark, sample_dir).agg(collect_set("doc_id")).first()[0]
    )
    near_duplicates_sql = queries.get_reference_sql("near_duplicates")
    reference_rows = run_corpus_sql(
        sample_dir, f"FROM ({near_duplicates_sql}) LEFT JOIN labels USING (doc_id)"
    )
    component_ids = [
        row["component_id"] for row in reference_rows if row["doc_id"] in packed_ids
    ]
    assert len(set(component_ids)) >= 0.99 * len(component_ids)

    def retention_rate(toxic):
        canonical_ids = [
            row["doc_id"]
            for row in reference_rows
            if row["toxic"] == toxic and row["doc_id"] == row["component_id"]
        ]
        return len(packed_ids.intersection(canonical_ids)) / len(canonical_ids)

    assert retention_rate(toxic=0) > 0.97 and retention_rate(toxic=1) < 0.25
