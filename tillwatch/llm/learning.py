"""Utilities for fitting small models on a size-limited sample of labelled documents."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import iter_batch_ranges, lengths_to_offsets
from tillwatch.llm.frames import portions
from tillwatch.llm.hashed_text import N_BUCKETS, SparseRows
from tillwatch.llm.texts import Texts

_EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "label": pa.float64(),
        "buckets": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)
_CELLS_PER_BLOCK = 1 << 19

# The optimiser rescales intercepts by this factor, so that they change at about the same rate as the scores.
_INTERCEPT_SCALE = 10.0

# Maps (scores, intercepts) to the loss summed over all examples and its gradients with respect to both.
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample. Documents are taken in order of their id hash until ``max_rows`` rows or
    ``max_bytes`` of text is reached. Texts are never truncated, and sampling is deterministic.
    """

    max_rows: int
    max_bytes: int = 64 << 20

    def apply(self, df: DataFrame, *strata: str) -> DataFrame:
        """Apply the limits per stratum. Expects a ``draw`` column and input already reduced to about the limit."""
        window = Window.partitionBy(*strata or [lit(0)]).orderBy("draw", "text")
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        n_bytes = zeroifnull(F.sum(octet_length("text")).over(preceding_rows))
        within_limit = (count("*").over(preceding_rows) < self.max_rows) & (
            n_bytes < self.max_bytes
        )
        return df.withColumn("within", within_limit).where("within").drop("within")


@dataclass(frozen=True)
class Examples:
    """Training features and labels, in a deterministic pseudo-random order."""

    blocks: Sequence[SparseRows]
    labels: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example's features with the weights."""
        return np.concatenate([block.times(weights) for block in self.blocks])

    def feature_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the feature vectors, given one weight per example."""
        weight_chunks = np.split(
            weights, np.cumsum([len(block) for block in self.blocks[:-1]], dtype=int)
        )
        return sum(
            block.transposed_times(chunk)
            for block, chunk in zip(self.blocks, weight_chunks)
        )

    def relevance(self, class_masks: Sequence[np.ndarray]) -> np.ndarray:
        """Return the range of each feature's smoothed log rate across classes (based on Wang and Manning, 2012)."""
        sums = [self.feature_sums(mask.astype(float)) for mask in class_masks]
        sizes = [np.count_nonzero(mask) for mask in class_masks]
        return np.ptp(
            [
                np.log(total / size + 0.1 / min(sizes))
                for total, size in zip(sums, sizes)
            ],
            axis=0,
        )


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[Texts], SparseRows],
    sample_limit: SampleLimit,
) -> Examples:
    """Sample the documents in ``labels`` (doc_id, label) and collect their features to the driver.

    Rows with a null id, a null text or no finite label are dropped. A document yields one example per distinct label.
    """
    labels = (
        labels.select("doc_id", col("label").cast("double"))
        .where(F.abs("label") < float("inf"))
        .distinct()
    )
    candidates = labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    candidates = candidates.orderBy("draw", "label").limit(sample_limit.max_rows)
    texts = docs.select("doc_id", "text").where(col("text").isNotNull())

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in portions(batches):
            features = extract_features(batch_texts)
            columns = [
                pa.ListArray.from_arrays(features.offsets, data)
                for data in (features.buckets, features.values)
            ]
            yield pa.record_batch(
                [batch["draw"], batch["label"], *columns], _EXAMPLE_SCHEMA
            )

    sample = sample_limit.apply(texts.join(broadcast(candidates), "doc_id"))
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return _build_example_blocks(
        sample.mapInArrow(featurize, from_arrow_schema(_EXAMPLE_SCHEMA)).toArrow()
    )


def fit_linear(
    examples: Examples,
    loss_fn: LossFunction,
    intercepts: np.ndarray,
    prior_scale: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts, with a Gaussian prior of standard deviation ``prior_scale`` on each weight."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[:N_BUCKETS]
        trial_intercepts = params[N_BUCKETS:] * _INTERCEPT_SCALE
        loss, score_grad, intercept_grad = loss_fn(
            examples.scores(raw_weights * prior_scale), trial_intercepts
        )
        raw_grad = examples.feature_sums(score_grad) * prior_scale + raw_weights
        return loss + _dot(raw_weights, raw_weights) / 2, np.concatenate(
            [raw_grad, intercept_grad * _INTERCEPT_SCALE]
        )

    solution = minimise(
        objective, np.concatenate([np.zeros(N_BUCKETS), intercepts / _INTERCEPT_SCALE])
    )
    return solution[:N_BUCKETS] * prior_scale, solution[N_BUCKETS:] * _INTERCEPT_SCALE


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 60,
) -> np.ndarray:
    """Minimise a smooth function that returns (value, gradient), using L-BFGS with backtracking line search."""
    history: deque = deque(maxlen=6)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        direction = _descent_direction(gradient, history)
        for step_size in 0.25 ** np.arange(12):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
        else:
            return params
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if (curvature := _dot(param_delta, grad_delta)) > 0:
            history.append((param_delta, grad_delta, curvature))
        params = params + param_delta
        improvement = value - new_value
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-5 * abs(value):
            break
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _build_example_blocks(table: pa.Table) -> Examples:
    """Sort collected examples by ``draw`` and split them into sparse blocks, copying each row's features only once."""
    order = pc.sort_indices(
        table, [("draw", "ascending"), ("label", "ascending")]
    ).to_numpy()
    buckets, values = (
        [table[name][row].values.to_numpy() for row in order]
        for name in ("buckets", "values")
    )
    offsets = lengths_to_offsets([len(row) for row in buckets])
    blocks = [
        SparseRows(
            offsets[start : stop + 1] - offsets[start],
            np.concatenate(buckets[start:stop]),
            np.concatenate(values[start:stop]),
        )
        for start, stop in iter_batch_ranges(offsets, _CELLS_PER_BLOCK)
    ]
    return Examples(blocks, table["label"].to_numpy()[order])


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = -gradient, []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(_dot(param_delta, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * param_delta
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose rounding depends on the number of cores."""
    return float(np.einsum("i,i", left, right))
