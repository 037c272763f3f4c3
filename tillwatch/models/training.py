"""Train candidate models on cleaned transactions."""

import math
import weakref
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    concat,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tillwatch.functions.transactions import is_labelled, label
from tillwatch.memory import room_to_cache
from tillwatch.models.candidates import CANDIDATES, Candidate
from tillwatch.models.features import MAX_BINS, MAX_INDEXED_VALUES, Encoder, FeatureSet
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.categories import Frequencies, collect_top_values
from tillwatch.operators.ordering import compact_duplicates
from tillwatch.schema import CLEAN_FIELDS
from tillwatch.session import Result, map_concurrently
from tillwatch.storage import checkpoint

# At each tree level, every task shuffles fixed-size statistics, up to tens of megabytes for a forest.
# Partition size therefore scales faster than task count, until the binned rows would no longer fit in memory.
MAX_ROWS_AT_MIN_TASKS = 10_000
MAX_ROWS_PER_TASK = 1_000_000
# Split selection runs one task per input partition, and its cost does not depend on the row count.
MIN_TASKS = 4
# Each level also needs an all-to-all shuffle, so beyond this limit the partition size grows instead.
MAX_TASKS = 100_000

MAX_COPIES_PER_EXAMPLE = 1000

# Estimator cache overhead per row, excluding four bytes per feature slot and per tree of a forest.
_FOREST_ROW_BYTES = 110
_BOOSTING_ROW_BYTES = 225

# Below any real row's weight fraction, but enough to prevent leaves with only zero-weight padding rows.
_MIN_LEAF_WEIGHT_FRACTION = 1e-18

# Declaring the number of classes saves the estimators a pass over the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingStats:
    """Statistics required to encode the training data for one feature set."""

    features: FeatureSet
    # Most frequent categorical values across all rows, including those with missing labels or features.
    frequencies: Frequencies
    # Class counts over rows that are both labelled and scorable.
    n_fraud: int
    n_genuine: int

    @property
    def n_rows(self) -> int:
        """The number of usable training rows."""
        return self.n_fraud + self.n_genuine

    def class_weights(self, candidate: Candidate) -> tuple[float, float]:
        """Return the ``(fraud, genuine)`` class weights for ``candidate``."""
        if not candidate.balanced:
            return 1.0, 1.0
        return self.n_rows / (2 * self.n_fraud), self.n_rows / (2 * self.n_genuine)

    def cached_bytes(self, candidate: Candidate) -> int:
        """Estimate the executor memory needed to cache the rows while fitting ``candidate``."""
        n_trees = candidate.parameters.get("numTrees")
        row_bytes = _FOREST_ROW_BYTES + 4 * n_trees if n_trees else _BOOSTING_ROW_BYTES
        return self.n_rows * (row_bytes + 4 * len(self.features.slots))


def compute_training_stats(
    train: DataFrame, feature_sets: Sequence[FeatureSet]
) -> list[TrainingStats]:
    """Compute statistics for all feature sets in one scan by counting labels as extra categorical columns."""
    text_columns = dict.fromkeys(
        name for features in feature_sets for name in features.text_columns
    )
    class_columns = {
        f"class_{index}": when(is_labelled() & features.is_scorable(), col("is_fraud"))
        for index, features in enumerate(feature_sets)
    }
    counts = collect_top_values(
        train.withColumns(class_columns),
        [*text_columns, *class_columns],
        MAX_INDEXED_VALUES,
    )
    return [
        TrainingStats(
            features,
            counts,
            n_fraud=counts[name].get("1", 0),
            n_genuine=counts[name].get("0", 0),
        )
        for features, name in zip(feature_sets, class_columns)
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, labelled training data shared by candidates with the same feature set."""

    census: TrainingStats
    encoder: Encoder
    # Columns: ``label``, ``features`` and ``copies``, the number of duplicate rows each example represents.
    examples: DataFrame
    # The DataFrame the examples were built from.
    source: DataFrame

    @classmethod
    def build(cls, train: DataFrame, stats: TrainingStats) -> "TrainingSet":
        """Encode every labelled, scorable row of ``train``.

        Estimators make many passes, so the examples are checkpointed: after an executor failure, partitions are
        reread rather than re-encoded. Examples are partitioned and sorted by content, so the model depends only on
        the training rows, not on input order, file layout, other rows in the same files or cluster size.
        """
        if not (stats.n_fraud and stats.n_genuine):
            raise ValueError(
                f"Training needs both classes but has {stats.n_fraud} frauds and {stats.n_genuine} genuine rows."
            )
        spark = train.sparkSession
        features = stats.features
        encoder = Encoder.from_frequencies(spark, stats.frequencies, features)

        # Sort by the cardholder's categorical features first so that adjacent rows follow the same tree
        # paths, which improves CPU cache locality.
        index_columns = [f"{name}_index" for name in reversed(features.text_columns)]
        encoded_df = encoder.encode(train.filter(is_labelled()))
        features_df = encoded_df.select(
            *dict.fromkeys([*index_columns, *features.slots]), "is_fraud"
        )
        vectors_df = encoder.assembler.transform(
            compact_duplicates(
                features_df, compute_task_count(stats.n_rows), MAX_COPIES_PER_EXAMPLE
            )
        )
        examples_df = vectors_df.select(
            label().alias("label", metadata=_BINARY_LABEL_METADATA),
            col("features").alias(
                "features",
                metadata=_strip_category_names(vectors_df.schema["features"].metadata),
            ),
            "copies",
        )
        return cls(stats, encoder, checkpoint(examples_df), train)

    def fit(self, candidate: Candidate) -> FraudModel:
        """Fit the candidate on all rows once enough executor memory is available.

        An estimator rereads its cached rows at every level of every tree. Concurrent fits that exceed the available
        memory would evict each other's cached rows to disk, so they are queued.
        """
        weight_params = {
            "weightCol": "weight",
            "minWeightFractionPerNode": _MIN_LEAF_WEIGHT_FRACTION,
        }
        estimator = candidate.learner(**weight_params, **candidate.parameters)
        with room_to_cache(
            self.examples.sparkSession, self.census.cached_bytes(candidate)
        ):
            classifier = estimator.fit(self.input_for(candidate))
        # Copying drops the training summary, which references the session and cannot be serialized to executors.
        return FraudModel(self.encoder, classifier.copy(), _make_examples_lookup(self))

    def input_for(self, candidate: Candidate) -> DataFrame:
        """Return the examples with a ``weight`` column that counts each training row exactly once."""
        fraud_weight, genuine_weight = self.census.class_weights(candidate)
        weight = when(col("label") == 1, fraud_weight).otherwise(genuine_weight)
        copies = col("copies")
        # Bootstrapping samples each duplicate independently, whereas boosting can use one row with their total weight.
        row_weights = (
            array_repeat(weight, copies)
            if candidate.parameters.get("bootstrap")
            else array(weight * copies)
        )
        # Spark caps the bin count at the row count, so pad with zero-weight rows that do not affect the fit.
        n_padding_rows = ceil(copies * MAX_BINS / self.census.n_rows).cast(
            "int"
        ) - size(row_weights)
        return self.examples.withColumn(
            "weight",
            explode(concat(row_weights, array_repeat(lit(0.0), n_padding_rows))),
        )


def compute_task_count(n_rows: int) -> int:
    """Return the task count. It must depend only on ``n_rows``, because partitioning affects bootstrap sampling."""
    target_tasks = MIN_TASKS * math.ceil((n_rows / MAX_ROWS_AT_MIN_TASKS) ** (1 / 3))
    return min(MAX_TASKS, max(target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK)))


def sample_training_rows(train: DataFrame, max_rows: int | None) -> DataFrame:
    """Downsample ``train`` to about ``max_rows`` labelled rows, or return it unchanged if ``max_rows`` is None.

    Estimators cache their input, so use this when the data exceeds the cluster's memory and disk. Rows are selected
    by a hash of their cleaned columns, so the sample is independent of data layout and duplicates stay together.
    """
    if max_rows is None:
        return train
    n_labelled = max(train.filter(is_labelled()).count(), 1)
    return train.filter(pmod(xxhash64(*CLEAN_FIELDS), lit(n_labelled)) < max_rows)


def train_model(
    train: DataFrame, candidate: Candidate, max_training_rows: int | None = None
) -> FraudModel:
    """Fit one candidate and its category indexes on ``train``, optionally downsampled by ``sample_training_rows``."""
    train = sample_training_rows(train, max_training_rows)
    (stats,) = compute_training_stats(train, [candidate.features])
    return TrainingSet.build(train, stats).fit(candidate)


def train_models(
    train: DataFrame, candidates: Sequence[Candidate] = CANDIDATES
) -> dict[str, FraudModel]:
    """Fit the candidates and return their models keyed by candidate name."""
    return train_each(train, lambda _, model: model, candidates)


def train_each(
    train: DataFrame,
    then: Callable[[str, FraudModel], Result],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> dict[str, Result]:
    """Fit the candidates and return the results of ``then(name, model)`` keyed by candidate name.

    Candidates with the same features share one training set. An estimator leaves the cluster idle while it
    selects each level's splits, so fits run concurrently as memory allows. The callback runs as soon as each
    model is ready.
    """
    spark = train.sparkSession
    results = dict.fromkeys(candidate.name for candidate in candidates)

    def fit_candidates(stats: TrainingStats) -> None:
        training_set = TrainingSet.build(train, stats)
        group_candidates = {
            candidate.name: candidate
            for candidate in candidates
            if candidate.features == stats.features
        }
        group_results = map_concurrently(
            spark,
            lambda name: then(name, training_set.fit(group_candidates[name])),
            group_candidates,
        )
        results.update(zip(group_candidates, group_results))

    feature_sets = list(dict.fromkeys(candidate.features for candidate in candidates))
    map_concurrently(spark, fit_candidates, compute_training_stats(train, feature_sets))
    return results


def _make_examples_lookup(
    training_set: TrainingSet,
) -> Callable[[DataFrame], DataFrame | None]:
    """Build a lookup from source DataFrame to examples, using a weak reference so the checkpoint can be released."""
    training_set_ref = weakref.ref(training_set)

    def get_examples(df: DataFrame) -> DataFrame | None:
        live_set = training_set_ref()
        return (
            live_set.examples
            if live_set is not None and live_set.source is df
            else None
        )

    return get_examples


def _strip_category_names(metadata: dict) -> dict:
    """Replace category names in vector metadata with their count, to avoid serializing them with every task."""
    attrs = metadata["ml_attr"]["attrs"]
    nominal_attrs = [
        {"idx": attr["idx"], "num_vals": len(attr["vals"])}
        for attr in attrs.get("nominal", [])
    ]
    return {
        "ml_attr": {**metadata["ml_attr"], "attrs": {**attrs, "nominal": nominal_attrs}}
    }
