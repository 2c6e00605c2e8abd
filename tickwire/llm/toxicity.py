"""Detect toxic passages as maximal scoring segments of a text's words.

Each word is scored by its log-odds in toxic versus clean documents, smoothed with a Dirichlet prior. Neutral words get
a small negative score. Log-odds are also learned for word prefixes, so an unseen inflected form is scored by its stem.
The Ruzzo-Tompa algorithm (1999) finds all maximal segments in linear time.

In clean text, high-scoring segments are rare: their count grows with text length and decays exponentially with score
(Karlin and Altschul, 1990). This null model is fitted on clean documents and assigns each segment an E-value. The
excess surprisal of a document's significant segments is summed and calibrated to a probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sqrt,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tickwire.llm.corpus import doc_id, text_function
from tickwire.llm.ragged import list_array, parent_indices, struct_array
from tickwire.llm.words import ALPHANUMERIC, split_words
from tickwire.scale.joins import materialize_join_side
from tickwire.scale.threads import ensure_min_partitions
from tickwire.storage.folders import materialize

# Matches the same words as splitting with ALPHANUMERIC, given lowercase text.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# A word's stems are its byte prefixes of these lengths, plus the full word with a trailing space.
_STEM_BYTE_LENGTHS = range(3, 10)
# With this penalty per neutral word, toxic words up to about 200 words apart merge into one passage.
DEFAULT_WORD_SCORE = -0.02
MAX_E_VALUE = 0.02
_NUM_FOLDS = 4
_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)
_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal scoring subsequence, from left to right."""
    prefix_sums = np.append(0.0, np.cumsum(scores))
    positions = np.flatnonzero(scores > 0)
    # Each candidate holds its start, end, the prefix sums before and after it, and the index of the nearest earlier
    # candidate with a lower starting prefix sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    for pos, low, high in zip(
        positions.tolist(),
        prefix_sums[positions].tolist(),
        prefix_sums[positions + 1].tolist(),
    ):
        start, lower_idx = pos, len(candidates) - 1
        while lower_idx >= 0:
            other_start, _, other_low, other_high, next_lower_idx = candidates[
                lower_idx
            ]
            if other_low < low:
                if other_high >= high:
                    break
                start, low = other_start, other_low
                del candidates[lower_idx:]
            lower_idx = next_lower_idx
        candidates.append((start, pos + 1, low, high, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


class Lexicon(NamedTuple):
    """Stems associated with toxic text, and their scores. A word's score is the maximum over its stems."""

    stems: pa.Array
    scores: np.ndarray

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        space, separator = pa.array([b" ", b""], vocabulary.type)
        padded = pc.binary_join_element_wise(vocabulary, space, separator)
        scores = np.append(self.scores, DEFAULT_WORD_SCORE)
        stems = [
            padded,
            *(pc.binary_slice(padded, 0, length) for length in _STEM_BYTE_LENGTHS),
        ]
        return np.max(
            [
                scores[pc.index_in(stem, self.stems).fill_null(-1).to_numpy()]
                for stem in stems
            ],
            axis=0,
        )

    def segments(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC)
        scores = self._word_scores(words.vocabulary)[words.ids]
        # The log-odds model word presence, so apply sublinear term frequency scaling to repeated words.
        matches = np.flatnonzero(scores > 0)
        text_word_keys = (
            parent_indices(words.counts)[matches] << 32 | words.ids[matches]
        )
        _, inverse, term_freqs = np.unique(
            text_word_keys, return_inverse=True, return_counts=True
        )
        scores[matches] *= ((1 + np.log(term_freqs)) / term_freqs)[inverse]

        by_text = [
            maximal_segments(text_scores)
            for text_scores in np.split(scores, words.offsets[1:-1])
        ]
        start, end, log_odds = (
            np.array([segment for group in by_text for segment in group])
            .reshape(-1, 3)
            .T
        )
        segments = struct_array(
            start=start.astype(np.int64), end=end.astype(np.int64), log_odds=log_odds
        )
        return struct_array(
            n_words=words.counts,
            segments=list_array(segments, np.array(list(map(len, by_text)))),
        )


def _flatten_segments(
    segmented: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `Lexicon.segments` output into per-text word counts and per-segment text indices and scores."""
    segments = segmented.field("segments")
    text_indices = parent_indices(segments.value_lengths().to_numpy())
    return (
        segmented.field("n_words").to_numpy(),
        text_indices,
        segments.flatten().field("log_odds").to_numpy(),
    )


class ChanceLaw(NamedTuple):
    """Null model: a clean text of n words averages `exp(log_rate - decay * s) * n` segments scoring at least s."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, segmented: pa.StructArray) -> "ChanceLaw":
        """Fit on clean texts by maximum likelihood, adding one pseudo-segment of score 1 in case they have none."""
        word_counts, _, scores = _flatten_segments(segmented)
        count = len(scores) + 1
        return cls(
            float(np.log(count / (word_counts.sum() + 1))),
            float(count / (scores.sum() + 1)),
        )

    def log_e_values(self, segmented: pa.StructArray) -> np.ndarray:
        word_counts, text_indices, scores = _flatten_segments(segmented)
        return self.log_rate + np.log(word_counts[text_indices]) - self.decay * scores

    def evidence(self, segmented: pa.StructArray) -> np.ndarray:
        """Sum `log(MAX_E_VALUE / e_value)` over the significant segments of each text."""
        excess_surprisal = np.maximum(
            0, np.log(MAX_E_VALUE) - self.log_e_values(segmented)
        )
        return np.bincount(
            _flatten_segments(segmented)[1], excess_surprisal, len(segmented)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A weak prior keeps the fit stable with few or no examples."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior_mean = np.array([-4.0, 1.0])
    weights, reg_param = np.zeros(2), 0.1
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - predicted) + reg_param * (prior_mean - weights),
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ChanceLaw
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        segmented = self.lexicon.segments(texts)
        e_values = np.exp(self.chance.log_e_values(segmented))
        segments = segmented.field("segments").flatten()
        is_significant = e_values <= MAX_E_VALUE
        passages = struct_array(
            **dict(zip(segments.type.names, segments.flatten())), e_value=e_values
        )
        counts = np.bincount(
            _flatten_segments(segmented)[1][is_significant], minlength=len(texts)
        )
        score = _sigmoid(self.intercept + self.slope * self.chance.evidence(segmented))
        return struct_array(
            score=score, passages=list_array(passages.filter(is_significant), counts)
        )


@dataclass(frozen=True)
class StemSelector:
    """Selects and scores the stems in the lexicon.

    The Dirichlet prior adds `prior` pseudo-counts to each stem, split between the labels in proportion to their total
    word counts. A stem is selected if its score is at least `min_score` and its log-likelihood ratio against
    independence from the label is at least `min_evidence`.
    """

    prior: float = 5.0
    min_score: float = 1.5
    min_evidence: float = 10.0
    max_stems: int = 50_000

    def lexicon(
        self, stems: pa.Array, counts: np.ndarray, totals: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from per-stem `counts` and overall word `totals` in clean and toxic documents."""
        label_fractions = (totals + 1) / (totals.sum() + 2)
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * label_fractions
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        rates = counts / label_fractions + self.prior
        scores = np.log(rates[:, 1] / rates[:, 0])
        is_selected = (scores >= self.min_score) & (
            log_likelihood_ratio >= self.min_evidence
        )
        return Lexicon(stems.filter(is_selected), scores[is_selected])


def _lower(text_col: str) -> Column:
    return lower(coalesce(text_col, lit("")))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their distinct texts with label and fold."""
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    candidates = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(1, valid_labels.count()))) < max_examples
    )
    sampled = candidates.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sampled, _ = materialize_join_side(
        sampled.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    examples = (
        documents.select(doc_id(), "text")
        .join(sampled, "doc_id")
        .select(_lower("text").alias("text"), "toxic")
    )
    return materialize(
        examples.distinct().withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )


def _count_stems(
    examples: DataFrame, max_stems: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the stems most associated with toxic texts, with stem counts and word totals by fold and label.

    Each word is counted once per text (document frequency).
    """
    cell = (col("fold") * 2 + col("toxic").cast("int")).alias("cell")
    cell_cols = [f"cell_{i}" for i in range(2 * _NUM_FOLDS)]
    words = explode(
        array_distinct(regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    ).alias("word")
    by_word = ensure_min_partitions(examples).select(cell, words).groupBy("word")
    counts = materialize(
        by_word.agg(
            *(
                count_if(col("cell") == i).alias(name)
                for i, name in enumerate(cell_cols)
            )
        )
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in cell_cols]
    totals = np.array(counts.agg(*sum_exprs).first()).reshape(_NUM_FOLDS, 2)

    padded = concat("word", lit(" ")).cast("binary")
    stems = array_distinct(
        array(padded, *(substring(padded, 1, length) for length in _STEM_BYTE_LENGTHS))
    )
    counts = counts.withColumn("stem", explode(stems)).groupBy("stem").agg(*sum_exprs)
    toxic_count = sum(map(col, cell_cols[1::2]))
    total_count = sum(map(col, cell_cols))
    residual = (
        toxic_count - total_count * float(totals[:, 1].sum() / max(1, totals.sum()))
    ) / sqrt(total_count)
    top_stems = (
        counts.filter((residual > 0) & (toxic_count > 1))
        .orderBy(residual.desc(), "stem")
        .limit(max_stems)
        .toArrow()
    )
    cell_counts = np.column_stack(
        [top_stems[name].to_numpy() for name in cell_cols]
    ).reshape(-1, _NUM_FOLDS, 2)
    return (
        top_stems["stem"].combine_chunks().cast(pa.large_binary()),
        cell_counts,
        totals,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    selector: StemSelector = StemSelector(),
) -> ToxicityModel:
    """Train on a sample of up to `max_examples` documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Calibration uses out-of-fold scores, so that it reflects how unseen texts will be scored.

    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and duplicate texts count once.
    With no training examples, the model gives every text the same low score.
    """
    examples = _sample_examples(documents, labels, max_examples)
    stems, counts, totals = _count_stems(examples, selector.max_stems)

    def build_lexicon(held_out_fold: int | None) -> Lexicon:
        train_mask = np.arange(_NUM_FOLDS) != held_out_fold
        return selector.lexicon(
            stems, counts[:, train_mask].sum(axis=1), totals[train_mask].sum(axis=0)
        )

    def segment_fold(fold: int) -> Column:
        lexicon = build_lexicon(fold)
        in_fold = col("fold") == fold
        return when(
            in_fold,
            text_function(lambda: lexicon.segments, _SEGMENTS_SCHEMA)(
                when(in_fold, col("text"))
            ),
        )

    out_of_fold = (
        ensure_min_partitions(examples)
        .select(
            "toxic", coalesce(*map(segment_fold, range(_NUM_FOLDS))).alias("scanned")
        )
        .toArrow()
    )
    segmented = out_of_fold["scanned"].combine_chunks()
    is_toxic = out_of_fold["toxic"].to_numpy().astype(bool)
    null_model = ChanceLaw.fit(segmented.filter(~is_toxic))
    return ToxicityModel(
        build_lexicon(None),
        null_model,
        *_fit_logistic(null_model.evidence(segmented), is_toxic),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability (`score`) and significant `passages`.

    Each passage has `start` and `end` word offsets, `log_odds`, and an `e_value`: the expected number of segments
    scoring at least as high in a clean text of the same length. Ties between segments go to the shorter one. Null and
    empty texts get no passages and the lowest score, and long texts are not truncated. Null ids and duplicate rows are
    scored like any other row.
    """
    predict = text_function(lambda: model.judge, _PREDICTION_SCHEMA)
    texts = ensure_min_partitions(documents.select(doc_id(), "text"))
    return texts.select("doc_id", predict(_lower("text")).alias("verdict")).select(
        "doc_id", "verdict.*"
    )
