"""Feature sets and the encoder that converts cleaned transactions into feature vectors.

An encoder is a ``PipelineModel`` of built-in Spark ML stages. It derives all features from the cleaned columns,
needs no label and never shuffles, so the same encoder serves training, batch scoring and streaming.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, concat_ws, explode, expr, when

from tillwatch.operators.categories import Frequencies, collect_top_values
from tillwatch.operators.preparation import TIME_FEATURES, with_time_features
from tillwatch.schema import CLEAN_FIELDS, EVENT_TIME, TEXT_FEATURES
from tillwatch.session import create_small_dataframe

# Maximum categories per feature that an estimator accepts. The last is reserved for null, rare and unseen values.
MAX_BINS = 1000
MAX_INDEXED_VALUES = MAX_BINS - 1

# Each binned feature's input column and bin edges. A value on an edge belongs to the higher bin.
BINS = {
    "age_bin": ("age", [-math.inf, 0, *range(20, 101, 5), math.inf]),
    "transaction_minute_bin": (
        "transaction_minute",
        [-math.inf, *range(5, 56, 5), math.inf],
    ),
}


@dataclass(frozen=True)
class FeatureSet:
    """The ordered feature names that make up a feature vector."""

    slots: tuple[str, ...]

    @property
    def text_columns(self) -> list[str]:
        """The text columns that are string-indexed for this feature set."""
        return [name for name in TEXT_FEATURES if f"{name}_index" in self.slots]

    @property
    def required_columns(self) -> list[str]:
        """The columns that must be valid for a row to be scorable. Text columns may always be null."""
        return [
            EVENT_TIME,
            "dob",
            *(name for name in self.slots if name in CLEAN_FIELDS),
        ]

    @property
    def scorable_sql(self) -> str:
        """The SQL predicate that checks whether all required columns are valid."""
        return " AND ".join(map(_is_valid_sql, self.required_columns))

    def is_scorable(self) -> Column:
        """Return a boolean column that is true when all required columns are valid."""
        return expr(self.scorable_sql)


FULL = FeatureSet(
    (
        "amt",
        "age_bin",
        "transaction_hour",
        "transaction_minute_bin",
        "merchant_index",
        "category_index",
        "gender_index",
        "city_index",
        "state_index",
        "zip_index",
        "lat",
        "long",
        "occupation_index",
        "merch_lat",
        "merch_long",
    )
)
SMALL = FeatureSet(
    (
        "amt",
        "age_bin",
        "transaction_hour",
        "merchant_index",
        "category_index",
        "gender_index",
    )
)


@dataclass(frozen=True)
class Encoder:
    """Fitted pipeline stages that add ``scorable``, one column per feature, and the ``features`` vector."""

    deriver: SQLTransformer
    bucketizer: Bucketizer
    indexer: StringIndexerModel
    assembler: VectorAssembler

    @classmethod
    def fit(cls, train_df: DataFrame, feature_set: FeatureSet) -> "Encoder":
        """Fit category indices on all rows of ``train_df``, regardless of labels or missing values."""
        frequencies = collect_top_values(
            train_df, feature_set.text_columns, MAX_INDEXED_VALUES
        )
        return cls.from_frequencies(train_df.sparkSession, frequencies, feature_set)

    @classmethod
    def from_frequencies(
        cls, spark: SparkSession, frequencies: Frequencies, feature_set: FeatureSet
    ) -> "Encoder":
        """Build an encoder that indexes the values in ``frequencies``. Nulls and other values share the next index."""
        derived_exprs = {**TIME_FEATURES, "scorable": feature_set.scorable_sql}
        columns = ", ".join(f"{sql} AS {name}" for name, sql in derived_exprs.items())
        return cls(
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            _build_bucketizer([name for name in BINS if name in feature_set.slots]),
            _fit_indexer(spark, frequencies, feature_set.text_columns),
            # Missing values become NaN instead of raising, so bad rows cannot fail a stream. ``scorable`` marks them.
            VectorAssembler(
                inputCols=list(feature_set.slots),
                outputCol="features",
                handleInvalid="keep",
            ),
        )

    @property
    def stages(self) -> list:
        """The pipeline stages in execution order."""
        return [self.deriver, self.bucketizer, self.indexer, self.assembler]

    @property
    def features(self) -> FeatureSet:
        """The feature set that this encoder produces."""
        return FeatureSet(tuple(self.assembler.getInputCols()))

    def encode_all(self, transactions_df: DataFrame) -> DataFrame:
        """Encode every row, replacing any existing time feature columns."""
        return PipelineModel(self.stages).transform(
            transactions_df.drop(*TIME_FEATURES)
        )

    def encode(self, transactions_df: DataFrame) -> DataFrame:
        """Encode only the scorable rows."""
        # Spark does not push predicates through ML stages, so filter first to allow pushdown to the scan.
        return self.encode_all(transactions_df.filter(self.features.is_scorable()))

    def slot_columns(self) -> list[Column]:
        """Unpack the ``features`` vector into one named double column per feature."""
        values = vector_to_array(col("features"))
        return [values[i].alias(name) for i, name in enumerate(self.features.slots)]


def with_bins(transactions_df: DataFrame, kind: str = "double") -> DataFrame:
    """Add the time features and their bin indices, cast to type ``kind``. Null values get a null bin."""
    binned_df = _build_bucketizer(list(BINS)).transform(
        with_time_features(transactions_df)
    )
    return binned_df.withColumns({name: col(name).cast(kind) for name in BINS})


def find_unscorable_rows(transactions_df: DataFrame) -> DataFrame:
    """Return rows unscorable with ``FULL``, adding their ``missing`` inputs and whether these also block ``SMALL``."""
    missing_columns = [
        when(~expr(_is_valid_sql(name)), name) for name in FULL.required_columns
    ]
    reasons = {
        "missing": concat_ws(",", *missing_columns),
        "blocks_small": ~SMALL.is_scorable(),
    }
    return transactions_df.filter(~FULL.is_scorable()).withColumns(reasons)


def _is_valid_sql(name: str) -> str:
    if CLEAN_FIELDS[name] == "double":
        # Spark treats NaN as greater than infinity, so this also rejects NaN.
        return f"(`{name}` IS NOT NULL AND abs(`{name}`) < double('infinity'))"
    return f"`{name}` IS NOT NULL"


def _build_bucketizer(output_columns: Sequence[str]) -> Bucketizer:
    input_columns, splits = zip(*(BINS[name] for name in output_columns))
    return Bucketizer(
        inputCols=list(input_columns),
        splitsArray=list(splits),
        outputCols=list(output_columns),
    )


def _fit_indexer(
    spark: SparkSession, frequencies: Frequencies, columns: Sequence[str]
) -> StringIndexerModel:
    """Fit a ``StringIndexer`` on a small synthetic DataFrame whose maximum size depends only on ``MAX_BINS``.

    Fitting on the full table would collect every distinct merchant in one process. The synthetic data contains only
    the values that get their own bin, each repeated just enough to preserve frequency order and ties.
    """
    rows = []
    for name in columns:
        ranks = {
            n_rows: rank
            for rank, n_rows in enumerate(
                sorted(set(frequencies[name].values())), start=1
            )
        }
        rows += [
            (name, value, ranks[n_rows]) for value, n_rows in frequencies[name].items()
        ]
    synthetic_df = (
        create_small_dataframe(
            spark, rows, {"feature": "string", "value": "string", "repeats": "int"}
        )
        .withColumn("value", explode(array_repeat("value", "repeats")))
        .select(
            *(
                when(col("feature") == name, col("value")).alias(name)
                for name in columns
            )
        )
    )
    output_columns = [f"{name}_index" for name in columns]
    return StringIndexer(
        inputCols=list(columns), outputCols=output_columns, handleInvalid="keep"
    ).fit(synthetic_df)
