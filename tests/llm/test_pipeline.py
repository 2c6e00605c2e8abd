import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpora import (
    to_arrow_table,
    edge_case_documents,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tickwire.llm.corpus import filter_documents, text_hash
from tickwire.scale import joins

QUESTION = generate_text(50, 20)


def tables(spark, data_dir, documents) -> str:
    labeled_df = create_documents_df(spark, documents).withColumn("lang", lit("xx"))
    pq.write_table(labeled_df.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table([(1, QUESTION)], "item_id"), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(
    spark, tmp_path, monkeypatch
):
    near_duplicate = (30, f"{generate_text(1, 80)} and more")
    contaminated = (31, f"{generate_text(51, 30)} {QUESTION}")
    documents = [*edge_case_documents(), near_duplicate, contaminated, (32, "12 + 3")]
    dropped_by_stage = {
        "language_id": [*documents[:3], (None, None), (32, "12 + 3")],
        "exact_dedup": [
            (7, generate_text(1, 80)),
            (8, generate_text(2, 60)),
            (None, generate_text(2, 60)),
        ],
        "near_dedup": [(5, "WORD"), near_duplicate, edge_case_documents()[-1]],
        "decontamination": [contaminated],
    }
    monkeypatch.setattr(
        corpus_pipeline, "working_folder", lambda *_: f"{tmp_path}/stages"
    )
    packed_df = corpus_pipeline.run(spark, tables(spark, tmp_path, documents))

    for stage, rows in dropped_by_stage.items():
        for row in rows:
            documents.remove(row)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/stages/{stage}").drop("lang"),
            create_documents_df(spark, documents),
        )
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"),
        [{"doc_id": doc_id} for doc_id, _ in documents],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("stage", "staying"),
    [("exact_dedup", [1]), ("near_dedup", [1, 2]), ("decontamination", [1, 2, 2])],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, stage, staying):
    documents_df = create_documents_df(spark, [(1, None), (2, ""), (2, "")])
    actual_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents_df, tables(spark, tmp_path, [])
    )
    assert (
        actual_df.columns == documents_df.columns
        and sorted(row.doc_id for row in actual_df.collect()) == staying
    )


def test_filters_documents_when_dropped_rows_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    documents_df = create_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c")]
    )
    keep_flags_df = documents_df.select(
        "doc_id", text_hash(), (col("text") != "b").alias("kept")
    )
    assert_same_rows(
        filter_documents(documents_df, keep_flags_df),
        create_documents_df(spark, [(1, "a"), (None, "c")]),
    )
