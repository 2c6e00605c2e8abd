import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_arrow_table,
    edge_case_documents,
    heavily_duplicated_documents,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, run_sql
from tickwire.definitions import load_definition
from tickwire.llm import exact_duplicates, queries
from tickwire.llm.exact_duplicates import exact_duplicate_groups

WHITESPACE_DOCUMENTS = [
    (20, "a b"),
    (21, "a \t\r\nb"),
    (22, "a\nb"),
    (23, " a b"),
    (24, "\n\na  b"),
    (25, "a b"),
    (26, "A b"),
]
SKEWED_DOCUMENTS = [
    (doc_id, "the  same" if doc_id % 2 else "x" * 40 + generate_text(doc_id % 70, 3))
    for doc_id in range(-300, 300)
]


@pytest.mark.parametrize(
    ("documents", "ranges"),
    [
        (edge_case_documents() + WHITESPACE_DOCUMENTS, 1),
        (edge_case_documents() + WHITESPACE_DOCUMENTS, 40),
        (SKEWED_DOCUMENTS, 16),
        ([], None),
    ],
    ids=["one range", "more ranges than rows", "large group", "empty"],
)
def test_groups_match_reference_sql(spark, tmp_path, documents, ranges):
    pq.write_table(to_arrow_table(documents), tmp_path / "documents.parquet")
    groups_df = exact_duplicate_groups(
        create_documents_df(spark, documents), ranges
    ).drop("text_hash")
    assert_same_rows(groups_df, run_sql(load_definition("exact_duplicates"), tmp_path))


def test_large_group_is_split_across_range_partitions_without_python_udfs(spark):
    runs_df = exact_duplicates._runs(create_documents_df(spark, SKEWED_DOCUMENTS), 16)
    assert (
        max(row["count"] for row in runs_df.groupBy("range").count().collect())
        < len(SKEWED_DOCUMENTS) / 10
    )
    plan = runs_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_sql(load_definition("exact_duplicates"), data_dirs["fleet"])
    assert_same_rows(queries.exact_duplicates(spark, data_dirs["fleet"]), expected)


def test_heavy_duplication_does_not_skew_partitions_or_lose_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_REPEATS_AT_ONCE", 100)
    rows = heavily_duplicated_documents()
    documents_df = create_documents_df(spark, rows)
    partition_sizes = (
        exact_duplicates._runs(documents_df, 16).groupBy("range").count().collect()
    )
    assert max(size["count"] for size in partition_sizes) < 2 * len(rows) / 16

    groups_df = exact_duplicate_groups(documents_df, 16)
    assert_same_rows(groups_df, exact_duplicate_groups(documents_df, 1))
    duplicate_counts = (
        groups_df.filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
        .collect()
    )
    assert set(map(tuple, duplicate_counts)) == {
        (keep_id, size, is_kept, 1 if is_kept else size - 1)
        for keep_id, size in [(7, 502), (None, 500), (None, 499)]
        for is_kept in (True, False)
    }
