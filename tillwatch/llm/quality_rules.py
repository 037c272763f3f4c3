"""Text quality filtering with count-based heuristics and a calibrated logistic regression on hashed n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    find_runs,
    extract_windows,
    window_hashes,
    window_starts,
)
from tillwatch.llm.frames import ID_ONLY, map_texts, apply_preserving_columns
from tillwatch.llm.hashed_text import (
    SparseRows,
    Tokens,
    to_code_points,
    build_frequency_matrix,
)
from tillwatch.llm.learning import (
    Examples,
    SampleLimit,
    collect_examples,
    fit_linear,
    minimise,
    sigmoid,
)
from tillwatch.llm.texts import Spans, Texts

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            pa.int64(),
        ),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "probability": pa.float64(),
    }
)

# Character classes by code point: digits, uppercase letters, symbols, and lowercase or non-ASCII characters.
_CHAR_CLASSES = [
    digits.encode(),
    ascii_uppercase.encode(),
    SYMBOLS,
    ascii_lowercase.encode() + bytes(range(128, 256)),
]
_CHAR_CLASS_LOOKUP = np.frombuffer(
    bytes.maketrans(
        b"".join(_CHAR_CLASSES),
        b"".join(chars[:1] * len(chars) for chars in _CHAR_CLASSES),
    ),
    np.uint8,
)

_PRIOR_SCALE = 5.0
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model in which the log odds of good quality are ``features @ weights + bias``."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return sigmoid(ngram_features(texts).times(self.weights) + self.bias)


def ngram_features(texts: Texts) -> SparseRows:
    """Build hashed features from word unigrams and bigrams, character trigrams and character-class 4-grams."""
    spans = texts.words()
    words = Tokens(texts.hashes(spans), spans.offsets)
    code_points = to_code_points(texts.decoded())
    char_classes = Tokens(
        _CHAR_CLASS_LOOKUP.take(code_points.symbols, mode="clip"), code_points.offsets
    )
    bigrams = words.ngrams(2)
    # Map all bigrams of two identical words to a single feature.
    bigrams.symbols[words.is_echo()[window_starts(words.offsets, 2)[0] + 1]] = 0
    return build_frequency_matrix(
        [words, bigrams, code_points.ngrams(3), char_classes.ngrams(4)]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(3_000, 12 << 20),
) -> QualityModel | None:
    """Fit a model on a bounded sample of the documents whose ``quality`` in ``labels`` is 1 (good) or 0.

    The regression is trained on three quarters of each class. The held-out quarter is used for Platt scaling, which
    is folded into the weights. Returns None if either class has fewer than two examples.
    """
    valid_labels = labels.select("doc_id", col("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    return _fit(collect_examples(docs, valid_labels, ngram_features, limit))


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel | None,
    min_probability: float = MIN_PROBABILITY,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Evaluate the quality of each document's full text. Returns the ``keep`` columns plus:

    - ``n_words`` and ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them;
    - ``n_symbols``: the number of characters from ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once;
    - ``base_failed``: whether the text has fewer than 20 words or more than 30% repeated words;
    - ``kept``: whether the text passes those rules and its quality ``probability`` is at least ``min_probability``.

    Null and empty texts have zero counts and fail. If ``model`` is None, the probability is null and only the
    count-based rules apply. Rows are processed independently, so duplicate rows and null ids pass through.
    Empty input produces empty output.
    """

    def evaluate_batch(texts: Texts) -> list[np.ndarray]:
        counts = _compute_text_stats(texts)
        n_words, n_repeat_words = counts[0], counts[-1]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        probability = (
            np.full(len(texts), np.nan) if model is None else model.probabilities(texts)
        )
        return [
            *counts,
            failed,
            ~(failed | (probability < min_probability)),
            probability,
        ]

    return map_texts(docs, evaluate_batch, _RESULT_SCHEMA, keep)


def filter_by_quality_rules(
    docs: DataFrame,
    model: QualityModel | None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the documents kept by ``apply_quality_rules``, preserving all columns. Does not shuffle."""
    return apply_preserving_columns(
        docs,
        lambda df: apply_quality_rules(df, model, min_probability, df.columns).filter(
            "kept"
        ),
    )


def _fit(examples: Examples) -> QualityModel | None:
    is_positive = examples.labels == 1
    if min(np.count_nonzero(is_positive), np.count_nonzero(~is_positive)) < 2:
        return None
    held_out = (
        np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum())
        % _CALIBRATION_STRIDE
        == 2
    )

    def loss(
        scores: np.ndarray, bias: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        losses, grads = _log_loss(scores + bias, is_positive) * ~held_out
        return losses.sum(), grads, grads.sum(keepdims=True)

    weights, _ = fit_linear(examples, loss, np.zeros(1), _PRIOR_SCALE)
    slope, bias = _fit_platt_scaling(
        examples.scores(weights)[held_out], is_positive[held_out]
    )
    return QualityModel(slope * weights, bias)


def _fit_platt_scaling(scores: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map scores to log odds. Label smoothing keeps them finite (Platt, 1999)."""
    targets = np.where(
        is_positive,
        1 - 1 / (np.count_nonzero(is_positive) + 2),
        1 / (np.count_nonzero(~is_positive) + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, grads = _log_loss(params[0] * scores + params[1], targets)
        return losses.sum(), np.array([(grads * scores).sum(), grads.sum()])

    return minimise(objective, np.array([1.0, 0.0]))


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the per-example cross-entropy (row 0) and its gradient with respect to the log odds (row 1)."""
    return np.stack(
        [np.logaddexp(0, log_odds) - targets * log_odds, sigmoid(log_odds) - targets]
    )


def _compute_text_stats(texts: Texts) -> list[np.ndarray]:
    in_word = texts.in_word()
    words = texts.stretches(in_word)
    is_char_start = texts.data & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    return [
        np.diff(words.offsets),
        row_sums(in_word & is_char_start, texts.offsets),
        row_sums(is_symbol, texts.offsets),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def _factorize_spans(texts: Texts, spans: Spans) -> np.ndarray:
    """Encode spans as integer ids. Two spans share an id if and only if they have equal bytes in the same text."""
    codes, vocabulary = texts.cut(spans.starts, spans.stops).numbered()
    return offsets_to_row_indices(spans.offsets) * len(vocabulary) + codes


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.stretches(texts.data != ord("\n"))
    is_duplicate = np.searchsorted(words.starts, lines.stops) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[np.unique(_factorize_spans(texts, lines), return_index=True)[1]] = (
        False
    )
    return row_sums(is_duplicate, lines.offsets)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    word_ids = _factorize_spans(texts, words)
    starts, _ = window_starts(words.offsets, REPEAT_WINDOW)
    starts = starts[
        _find_duplicate_indices(window_hashes(word_ids, REPEAT_WINDOW)[starts])
    ]
    starts = starts[
        _find_duplicate_indices(extract_windows(word_ids, starts, REPEAT_WINDOW))
    ]
    newly_covered = np.minimum(np.diff(starts, append=len(word_ids)), REPEAT_WINDOW)
    return row_sums(newly_covered, np.searchsorted(starts, words.offsets))


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    order = np.argsort(values)
    _, counts = find_runs(values[order])
    return np.sort(order[(counts > 1).repeat(counts)])
