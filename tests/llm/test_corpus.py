from collections import Counter

from tests.llm.corpora import (
    edge_case_documents,
    heavily_duplicated_documents,
    create_documents_df,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickwire.llm.corpus import shard_documents


def test_heavy_duplication_does_not_skew_shards(spark):
    documents = heavily_duplicated_documents()
    (sharded_df, num_shards), (reversed_df, _) = (
        shard_documents(create_documents_df(spark, rows), 20_000)
        for rows in (documents, documents[::-1])
    )
    rows = collect_rows(sharded_df)
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        set(shard_sizes) <= set(range(num_shards))
        and max(shard_sizes.values()) < 2 * len(documents) / num_shards
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(documents)
    assert_same_rows(rows, reversed_df)


def test_preserves_duplicate_rows_larger_than_shard_size(spark):
    documents = edge_case_documents() * 2
    sharded_df, _ = shard_documents(create_documents_df(spark, documents), 1_000)
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(sharded_df)
    ) == Counter(documents)
