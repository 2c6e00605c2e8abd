import math
import random
from itertools import groupby

import pytest
import xxhash
from pyspark.sql.functions import lit, transform

from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import assert_same_rows
from tickwire.llm import queries
from tickwire.llm.line_chunks import Chunking, remove_repeated_chunks

PASSAGE = [generate_text(seed, 5) for seed in range(40, 80)]


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def spark_hash(text):
    return xxhash.xxh64_intdigest(text.encode(), seed=42)


def find_passages(lines, min_lines):
    """Yield (start, end) spans with at least `min_lines` non-blank lines, never splitting a run of blank lines.

    Very long spans are skipped because the shorter spans within them cover the same lines.
    """
    non_blank = [bool(line.encode().strip()) for line in lines]
    boundaries = [
        i
        for i in range(len(lines) + 1)
        if i in (0, len(lines)) or non_blank[i - 1] or non_blank[i]
    ]
    for index, start in enumerate(boundaries):
        yield from (
            (start, end)
            for end in boundaries[index + 1 : index + 13]
            if sum(non_blank[start:end]) >= min_lines
        )


def brute_force(documents, min_lines=2):
    def sort_key(row):
        return math.inf if row[0] is None else row[0], to_signed_int64(
            spark_hash(row[1] or "")
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(documents), key=sort_key):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start, end in find_passages(lines, min_lines):
            if (passage := tuple(lines[start:end])) in seen:
                removed_indices.update(range(start, end))
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        removed = [{"start": run[0], "lines": len(run)} for run in runs]
        remaining = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_lines": len(lines),
            "removed": removed,
            "text": remaining,
        }
    return [results[row] for row in documents]


def remaining_lines(spark, texts):
    documents_df = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    return [
        row.text.splitlines()
        for row in remove_repeated_chunks(documents_df).orderBy("doc_id").collect()
    ]


def shifted_documents():
    preambles = (
        [generate_text(200 + offset * 9 + line, 5) for line in range(offset)]
        for offset in range(6)
    )
    return [
        (doc_id, "\n".join(preamble + PASSAGE))
        for doc_id, preamble in enumerate(preambles, 20)
    ]


def repetitive_documents():
    return [
        (30, "\n" * 50),
        (31, "\n".join(PASSAGE[::-1] * 500)),
        (None, "\n".join(PASSAGE)),
    ]


@pytest.mark.parametrize(
    "documents",
    [edge_case_documents() + shifted_documents() + repetitive_documents(), []],
    ids=["awkward", "empty"],
)
def test_removal_matches_brute_force(spark, documents):
    assert_same_rows(
        remove_repeated_chunks(create_documents_df(spark, documents)),
        brute_force(documents),
    )


def test_detects_passage_at_any_offset_and_keeps_first_occurrence(spark):
    first, *duplicates = (
        remove_repeated_chunks(create_documents_df(spark, shifted_documents()))
        .orderBy("doc_id")
        .collect()
    )
    assert first.text == "\n".join(PASSAGE)
    for offset, row in enumerate(duplicates, 1):
        assert (
            row.removed[0].start >= offset
            and sum(chunk.lines for chunk in row.removed) >= 25
        )


def test_fully_removes_short_duplicate_passages_in_any_context(spark):
    def generate_lines(count):
        return [generate_text(next(seeds), 5) for _ in range(count)]

    seeds = iter(range(1000, 10_000))
    texts = []
    expected = []
    for length in range(2, 9):
        for trial in range(20):
            passage = generate_lines(length)
            prefix = generate_lines(trial % 5)
            suffix = generate_lines(trial % 4)
            original = generate_lines(trial % 3) + passage + generate_lines(trial % 2)
            texts += [original, prefix + passage + suffix]
            expected += [original, prefix + suffix]
    assert remaining_lines(spark, texts) == expected


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_random_low_cardinality_lines_match_brute_force(spark, min_lines):
    lines = ["", "", " ", *"abcdefghijkl"]
    documents = [
        (seed, "\n".join(random.Random(seed).choices(lines, k=seed % 13)))
        for seed in range(200)
    ]
    actual_df = remove_repeated_chunks(
        create_documents_df(spark, documents), Chunking(min_lines=min_lines)
    )
    assert_same_rows(actual_df, brute_force(documents, min_lines))


def test_removes_all_lines_of_duplicate_document(spark):
    texts = [
        PASSAGE[:3],
        PASSAGE[3:30],
        ["", " ", PASSAGE[30], "", *PASSAGE[31:], "", "", ""],
    ]
    assert remaining_lines(spark, texts + texts)[len(texts) :] == [[]] * len(texts)


def test_collapses_consecutive_repeats_and_keeps_isolated_duplicate_line(spark):
    runs = [[line] * 30 for line in PASSAGE[:12]]
    isolated = [PASSAGE[20], PASSAGE[0], PASSAGE[21]]
    expected = [*(run[:1] for run in runs), PASSAGE[12:14], isolated]
    assert remaining_lines(spark, [*runs, PASSAGE[12:14] * 15, isolated]) == expected


def test_hash_collisions_do_not_cause_false_positives(spark):
    class ConstantHashChunking(Chunking):
        def chunks(self, lines):
            return transform(
                super().chunks(lines), lambda chunk: chunk.withField("hash", lit(0))
            )

    assert_same_rows(
        remove_repeated_chunks(
            create_documents_df(spark, shifted_documents()), ConstantHashChunking()
        ),
        brute_force(shifted_documents()),
    )


def test_query_matches_brute_force(spark, data_dirs):
    expected = brute_force(stored(data_dirs["fleet"]))
    for row in expected:
        removed = row.pop("removed")
        row |= {
            "n_chunks_removed": len(removed),
            "n_lines_removed": sum(chunk["lines"] for chunk in removed),
        }
    assert_same_rows(queries.repeated_line_chunks(spark, data_dirs["fleet"]), expected)
