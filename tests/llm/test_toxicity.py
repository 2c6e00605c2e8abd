import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import collect_rows
from tickwire.llm import queries
from tickwire.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity

# Synthetic placeholders for real insults.
INSULTS = ["grumbix", "snarfle", "blörk", "yuckett"]
LABELS = "doc_id long, toxic int"


def find_segments_recursively(scores, offset=0):
    """Select the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *find_segments_recursively(scores[:start], offset),
        best,
        *find_segments_recursively(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == find_segments_recursively(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        insults = random.Random(doc_id).sample(INSULTS, 3 if doc_id % 4 == 0 else 0)
        return " ".join(
            [generate_text(doc_id, 30), *insults, generate_text(1000 + doc_id, 30)]
        )

    documents_df = create_documents_df(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(100, 400)]
        + edge_case_documents(),
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    edge_case_labels = [
        (None, 1),
        (4, None),
        (1, 0),
        (2, 1),
        (100, 0),
        (104, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents_df, spark.createDataFrame(labels + edge_case_labels, LABELS)
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = " ".join(
        [
            generate_text(1, 2000),
            *INSULTS,
            generate_text(2, 2000),
            " ".join(INSULTS).upper(),
        ]
    )
    documents_df = create_documents_df(spark, [(1, text), (2, generate_text(3, 4000))])
    toxic, clean = score_toxicity(documents_df, model).orderBy("doc_id").collect()
    assert [(passage.start, passage.end) for passage in toxic.passages] == [
        (2000, 2004),
        (4004, 4008),
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.passages


def test_passage_e_value_scales_with_text_length(spark, model):
    documents_df = create_documents_df(
        spark,
        [
            (num_words, f"{generate_text(1, num_words - 4)} {' '.join(INSULTS)}")
            for num_words in (100, 1000)
        ],
    )
    short_doc_passage, long_doc_passage = (
        row.passages[0]
        for row in score_toxicity(documents_df, model).orderBy("doc_id").collect()
    )
    assert long_doc_passage.e_value == pytest.approx(10 * short_doc_passage.e_value)


def test_handles_edge_case_documents(spark, model):
    predictions = collect_rows(
        score_toxicity(create_documents_df(spark, edge_case_documents()), model)
    )
    assert len(predictions) == len(edge_case_documents())
    assert all(0 < row["score"] < 0.1 and row["passages"] == [] for row in predictions)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_predicts_non_toxic_without_training_data(spark):
    untrained_model = fit_toxicity_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS)
    )
    assert (
        0
        < score_toxicity(
            create_documents_df(spark, [(1, " ".join(INSULTS))]), untrained_model
        )
        .first()
        .score
        < 0.1
    )


@pytest.mark.parametrize(("tables", "least_f1"), [("fleet", 0.85), ("large", 0.97)])
def test_held_out_f1_score(spark, data_dirs, tables, least_f1):
    labels = dict(stored(data_dirs[tables], "labels", "doc_id", "toxic"))
    predictions = collect_rows(queries.document_toxicity(spark, data_dirs[tables]))
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    pairs = np.array([(row["predicted"], labels[row["doc_id"]]) for row in eval_rows])
    assert len(predictions) == len(stored(data_dirs[tables]))
    assert 2 * pairs.prod(axis=1).sum() / pairs.sum() >= least_f1
