"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed word features scores each text, and ordered thresholds map the score to grades:
P(grade > grades[k]) = sigmoid(score - thresholds[k]).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwatch.llm.frames import ID_ONLY, map_texts, apply_preserving_columns
from tillwatch.llm.hashed_text import SparseRows, Tokens, build_frequency_matrix
from tillwatch.llm.learning import (
    Examples,
    SampleLimit,
    collect_examples,
    fit_linear,
    sigmoid,
)
from tillwatch.llm.texts import Texts

JUNK, TOXIC, CLEAN = range(3)

MIN_TAIL_PROBABILITY = 0.5

# Prefix lengths used as approximate stems, so the model generalizes to rare and unseen word forms.
STEM_BYTES = (4, 6)

_RESULT_SCHEMA = pa.schema(
    {
        "expected_grade": pa.float64(),
        "tail_probability": pa.float64(),
        "kept": pa.bool_(),
    }
)

_PRIOR_SCALE = 4.0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model: ascending training ``grades``, thresholds between adjacent grades, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        tail_probs = sigmoid(
            word_features(texts).times(self.weights)[:, None] - self.thresholds
        )
        return np.abs(np.diff(tail_probs, prepend=1, append=0))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Convert the ``quality`` and ``toxic`` flags to grades: 0 for junk, 1 for well-formed but toxic, 2 for clean.

    The grade is null if a flag needed to determine it is missing.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(
        quality == 1, when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def word_features(texts: Texts) -> SparseRows:
    """Build hashed frequency features from lowercase words, stems, punctuation and consecutive repeated words."""
    lowered = texts.ascii_lower()
    data = lowered.data
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    word_spans = lowered.stretches(in_word)
    stems = [
        word_spans._replace(
            stops=np.minimum(word_spans.stops, word_spans.starts + length)
        )
        for length in STEM_BYTES
    ]
    punctuation = lowered.stretches(lowered.in_word() & ~in_word)
    words, *other_tokens = (
        Tokens(lowered.hashes(spans), spans.offsets)
        for spans in (word_spans, *stems, punctuation)
    )
    return build_frequency_matrix(
        [words, *other_tokens, Tokens(words.is_echo(), words.offsets)]
    )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    limit: SampleLimit = SampleLimit(8_000, 28 << 20),
) -> OrdinalModel | None:
    """Fit a model on a bounded sample of the documents that have a numeric ``grade`` in ``ratings``, on any scale.

    Returns None if the sample has fewer than two distinct grades.
    """
    return _fit(
        collect_examples(
            docs,
            ratings.select("doc_id", col("grade").alias("label")),
            word_features,
            limit,
        )
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = CLEAN,
    min_probability: float = MIN_TAIL_PROBABILITY,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Grade each document's full text. Returns the ``keep`` columns, ``expected_grade``, ``tail_probability``
    (the probability of ``min_grade`` or higher), and ``kept`` (whether that is at least ``min_probability``).

    Null, empty and whitespace-only texts get null scores and are not kept. If ``model`` is None, all scores are null
    and all non-blank texts are kept. Rows are processed independently, so duplicate rows and null ids pass through.
    Empty input produces empty output.
    """

    def grade_batch(texts: Texts) -> list[np.ndarray]:
        has_words = np.diff(texts.words().offsets) > 0
        expected = tail_prob = np.full(len(texts), np.nan)
        if model is not None:
            probs = np.where(has_words[:, None], model.probabilities(texts), np.nan)
            expected = (probs * model.grades).sum(axis=1)
            tail_prob = (probs * (model.grades >= min_grade)).sum(axis=1)
        return [expected, tail_prob, has_words & ~(tail_prob < min_probability)]

    return map_texts(docs, grade_batch, _RESULT_SCHEMA, keep)


def filter_by_grade(
    docs: DataFrame, model: OrdinalModel | None, min_grade: float = CLEAN
) -> DataFrame:
    """Return the documents kept by ``grade_documents``, preserving all columns. Does not shuffle."""
    return apply_preserving_columns(
        docs,
        lambda df: grade_documents(df, model, min_grade, keep=df.columns).filter(
            "kept"
        ),
    )


def _fit(examples: Examples) -> OrdinalModel | None:
    grades, levels = np.unique(examples.labels, return_inverse=True)
    if len(grades) < 2:
        return None

    def loss(
        scores: np.ndarray, params: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        cutpoints = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(params), [np.inf]]
        )
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        width = -np.expm1(lower - upper)
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width)
        lower_grads = sigmoid(lower) + 1 / width - 1
        upper_grads = 1 - 1 / width - sigmoid(-upper)
        threshold_grads = (
            np.bincount(levels, upper_grads)[:-1] + np.bincount(levels, lower_grads)[1:]
        )
        param_grads = threshold_grads[::-1].cumsum()[::-1] * np.append(
            1, sigmoid(params[1:])
        )
        return losses.sum(), -lower_grads - upper_grads, param_grads

    # Scale the prior by relevance: the few discriminative words can get large weights, and the rest shrink toward zero.
    relevance = examples.relevance([levels == level for level in range(len(grades))])
    weights, params = fit_linear(
        examples,
        loss,
        np.zeros(len(grades) - 1),
        _PRIOR_SCALE * relevance * (1 + relevance),
    )
    return OrdinalModel(grades, _to_ordered_thresholds(params), weights)


def _to_ordered_thresholds(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first is used as is, the rest as softplus steps."""
    return np.append(params[0], np.logaddexp(0, params[1:])).cumsum()
