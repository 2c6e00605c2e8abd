import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_arrow_table,
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import assert_same_rows
from tickwire.llm import queries
from tickwire.llm.decontamination import find_benchmark_matches, remove_contaminated

QUESTION_WORDS = generate_text(20, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:25])),
    (9, " ".join(QUESTION_WORDS[5:25])),
    (2, "Short, item!"),
    (3, "la " * 14),
    (4, None),
    (5, "?!"),
    (6, "größe  naïve"),
    (None, generate_text(2, 12)),
]
CONTAMINATED_DOCUMENTS = [
    (
        20,
        f"{generate_text(21, 7)} {'-'.join(QUESTION_WORDS[2:18]).upper()}; {generate_text(22, 5)}",
    ),
    (21, " ".join(QUESTION_WORDS[:9])),
    (22, " ".join(QUESTION_WORDS[9:18])),
    (23, "a short item, a SHORT ITEM, a short"),
    (24, "item " + "la " * 40),
    (25, f"{generate_text(23, 40_000)} {' '.join(QUESTION_WORDS[-10:])}"),
]


def brute_force(documents, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(bool(words), len(words) - 9)):
            ngram_index[words[i : i + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize(text)
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        item_ids = sorted(
            map(
                str,
                {item for i, n in matches for item in ngram_index[words[i : i + n]]}
                - {None},
            )
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len({i + offset for i, n in matches for offset in range(n)}),
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            "contaminated": bool(matches),
        }


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        (edge_case_documents() + CONTAMINATED_DOCUMENTS, BENCHMARK_ITEMS),
        (CONTAMINATED_DOCUMENTS, []),
        ([(1, None)], BENCHMARK_ITEMS),
        ([], BENCHMARK_ITEMS),
    ],
    ids=["awkward", "no items", "no words", "empty"],
)
def test_overlap_matches_brute_force(spark, tmp_path, documents, items):
    pq.write_table(
        create_documents_df(spark, documents).toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(to_arrow_table(items, "item_id"), tmp_path / "benchmark.parquet")
    actual_df = queries.benchmark_overlap(spark, str(tmp_path)).drop("longest_match")
    assert_same_rows(actual_df, list(brute_force(documents, items)))


def test_reports_longest_matches_with_offsets(spark):
    benchmark_df = spark.createDataFrame(to_arrow_table(BENCHMARK_ITEMS, "item_id"))
    actual = find_benchmark_matches(
        create_documents_df(spark, CONTAMINATED_DOCUMENTS[:1]), benchmark_df
    ).first()
    assert [tuple(match) for match in actual.matches] == [
        (7, 16, "10", 2),
        (10, 13, "9", 0),
    ]


def test_batching_benchmark_does_not_change_matches_or_removals(spark):
    rows = edge_case_documents() + CONTAMINATED_DOCUMENTS
    documents_df = create_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame(to_arrow_table(BENCHMARK_ITEMS, "item_id"))
    batched_df = find_benchmark_matches(documents_df, benchmark_df, max_bytes=200)
    assert_same_rows(batched_df, find_benchmark_matches(documents_df, benchmark_df))
    clean_rows = [
        row
        for row, overlap in zip(rows, brute_force(rows, BENCHMARK_ITEMS))
        if not overlap["contaminated"]
    ]
    assert_same_rows(
        remove_contaminated(documents_df, benchmark_df, max_bytes=200),
        create_documents_df(spark, clean_rows),
    )


def test_query_matches_brute_force(spark, data_dirs):
    expected = list(
        brute_force(stored(data_dirs["fleet"]), stored(data_dirs["fleet"], "benchmark"))
    )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dirs["fleet"]).drop("longest_match"),
        expected,
    )
