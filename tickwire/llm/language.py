"""Language identification with a byte-level recurrent network.

The network processes fixed-size windows bidirectionally and predicts language probabilities for each byte, which
are averaged over the document. Windowing keeps the cost per byte constant regardless of document length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tickwire.llm import gru
from tickwire.llm.corpus import doc_id, text_function
from tickwire.llm.ragged import to_byte_buffers, parent_indices, struct_array
from tickwire.scale.joins import materialize_join_side
from tickwire.scale.threads import ensure_min_partitions

UNDETERMINED = "und"
WINDOW_BYTES = 64
# Sized so that the network's working arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and the language label of each class. A model fitted on no examples has neither."""

    languages: tuple[str, ...]
    weights: gru.Weights | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language, or zero for empty texts."""
        data, offsets = to_byte_buffers(texts)
        windows, counts = gru.cut_windows(data, offsets, WINDOW_BYTES)
        rows = parent_indices(counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                sums,
                rows[batch],
                gru.predict_position_probabilities(self.weights, windows[batch])
                .sum(axis=1)
                .T,
            )
        return np.minimum(1.0, sums / np.maximum(1, np.diff(offsets))[:, None])

    def _best(self, texts: pa.Array) -> pa.Array:
        # Column 0 is UNDETERMINED, which argmax selects only when every language scores zero.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            scores[:, 1:] = self.probabilities(texts)
        labels = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its probability, `score`."""
        predict_udf = text_function(
            lambda: self._best, "lang_pred string, score double"
        )
        return predict_udf(when(_has_letter(text), text))


def _training_sample(
    labelled: DataFrame, max_samples: int, sample_bytes: int
) -> pa.Table:
    """Hash-sample up to `max_samples` documents, roughly balanced by language, and take one excerpt from each."""
    labelled = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    )
    # Duplicate texts share a hash and are sampled together, so count them once.
    distinct_count = approx_count_distinct(xxhash64("text")).alias("different")
    language_counts, num_languages = materialize_join_side(
        labelled.groupBy("lang").agg(distinct_count)
    )
    row_hash = xxhash64("text", "lang")
    start = pmod(
        xxhash64(row_hash), greatest(octet_length("text") - sample_bytes + 1, lit(1))
    ).cast("int")
    excerpt = substring(col("text").cast("binary"), start + 1, lit(sample_bytes))
    return (
        labelled.join(language_counts, "lang")
        .filter(
            pmod(row_hash, "different") < max(1, max_samples // max(1, num_languages))
        )
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy(xxhash64("excerpt"), "lang")
        .limit(max_samples)
        .toArrow()
    )


def fit_language_model(
    labelled: DataFrame,
    max_samples: int = 8_000,
    sample_bytes: int = 512,
    units: int = 16,
    steps: int = 300,
) -> LanguageModel:
    """Train on `text` and `lang`. Rows with a null language or no letters are ignored, and duplicates count once.

    Training runs on the driver with at most `max_samples` excerpts of `sample_bytes`, regardless of table size.
    The result is deterministic and independent of row order.
    """
    sample = _training_sample(labelled, max_samples, sample_bytes)
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, counts = gru.cut_windows(*to_byte_buffers(sample["excerpt"]), WINDOW_BYTES)
    return LanguageModel(
        tuple(languages), gru.train(windows, np.repeat(labels, counts), units, steps)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score` (0 to 1), predicted from its full text alone.

    Texts that are null or have no letters are UNDETERMINED with a score of 0, as are all texts if the model had no
    training examples. Ties go to the language that sorts first. Null ids and duplicate rows are scored normally.
    """
    texts = ensure_min_partitions(documents.select(doc_id(), "text"))
    return texts.select("doc_id", model.predict(col("text")).alias("best")).select(
        "doc_id", "best.*"
    )


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, whose language is identified with a probability of at least `min_score`."""
    pred = model.predict(col("text"))
    return ensure_min_partitions(documents).filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )
