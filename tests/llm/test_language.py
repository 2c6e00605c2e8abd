import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import reverse

from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import collect_rows
from tickwire.llm import gru, queries
from tickwire.llm.language import (
    _training_sample,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from tickwire.llm.ragged import to_byte_buffers

# Two of the synthetic languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"forth": "abc def ghi", "back": "cba fed ihg", "other": "жу ла ми"}


def training_examples(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    invalid_rows = [(None, "forth"), ("123", "digits"), (generate_text(0, 30), None)]
    return spark.createDataFrame(rows + invalid_rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(training_examples(spark), steps=80)


def make_windows(texts, width):
    return gru.cut_windows(*to_byte_buffers(pa.array(texts)), width)[0]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.initial_weights(4, 3, rng, np.float64)
    windows = make_windows(["abcabd", "dca", "b"], 6)
    labels = np.array([0, 2, 1])

    def compute_loss(weights):
        label_probs = gru.predict_position_probabilities(weights, windows)[
            labels, :, np.arange(3)
        ]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for name, gradient in gru.gradients(weights, windows, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=1e-15
        )


def test_padding_does_not_change_predictions():
    weights = gru.initial_weights(4, 3, np.random.default_rng(0))
    unpadded, padded = (
        gru.predict_position_probabilities(weights, make_windows(["short"], width))
        for width in (5, 9)
    )
    assert np.allclose(unpadded, padded[:, :5], atol=1e-6) and not padded[:, 5:].any()


def test_classifies_unseen_documents_using_byte_order_and_full_text(spark, model):
    texts = [generate_text(99, 8, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        f"{generate_text(98, 2_000, SYLLABLES['forth'])} {generate_text(98, 9_000, SYLLABLES['back'])}"
    )
    predictions_df = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    assert [row.lang_pred for row in predictions_df.collect()] == [*SYLLABLES, "back"]


def test_handles_edge_case_documents(spark, model):
    documents = [*edge_case_documents(), (20, "12 + 3.4 🙂")]
    predictions = collect_rows(
        identify_languages(create_documents_df(spark, documents), model)
    )
    undetermined = {
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] not in SYLLABLES
    }
    assert undetermined == {(doc_id, 0.0) for doc_id in (1, 2, 3, 20, None)}
    assert len(predictions) == len(documents) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        keep_identified(create_documents_df(spark, documents), model, 0).count()
        == len(documents) - 5
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "words")]),
        fit_language_model(training_examples(spark).limit(0)),
    )
    assert collect_rows(predictions_df) == [
        {"doc_id": 1, "lang_pred": "und", "score": 0.0}
    ]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    sample = _training_sample(training_examples(spark), 30, 50)
    assert (
        15 < sample.num_rows <= 30
        and max(map(len, sample["excerpt"].to_pylist())) == 50
    )
    assert sample == _training_sample(
        training_examples(spark).orderBy(reverse("text")), 30, 50
    )


def test_held_out_accuracy(spark, data_dirs):
    labels = dict(stored(data_dirs["fleet"], "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, data_dirs["fleet"]))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > len(labels) / 5
        and np.mean(is_correct) > 0.97
    )
