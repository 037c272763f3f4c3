"""Scoring and persistence for trained fraud models."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, when

from tillwatch.models.features import Encoder
from tillwatch.models.votes import is_shallow_forest, build_vote_counter
from tillwatch.operators.reshape import prevent_pushdown


@dataclass(frozen=True)
class FraudModel:
    """A feature encoder and the tree ensemble trained on its output."""

    encoder: Encoder
    classifier: RandomForestClassificationModel | GBTClassificationModel
    # Looks up the materialized training examples that ``encoder`` produced from a DataFrame, if any.
    examples_of: Callable[[DataFrame], DataFrame | None] = field(
        default=lambda _: None, compare=False, repr=False
    )

    @classmethod
    def load(cls, path: str) -> "FraudModel":
        """Load a model written by ``save``."""
        *encoder_stages, classifier = PipelineModel.load(path).stages
        return cls(Encoder(*encoder_stages), classifier)

    def save(self, path: str) -> str:
        """Save the model, overwriting any existing one, and return its path.

        The result is a standard ``PipelineModel``: any Spark job can load it and score cleaned rows, with or
        without this library.
        """
        PipelineModel([*self.encoder.stages, self.classifier]).write().overwrite().save(
            path
        )
        return path

    def score_all(self, transactions_df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` to a batch or streaming DataFrame. Unscorable rows get null."""
        predictions_df = self.classifier.transform(
            self.encoder.encode_all(transactions_df)
        )
        probability = when(col("scorable"), vector_to_array(col("probability"))[1])
        return predictions_df.select(
            *transactions_df.columns, prevent_pushdown(probability).alias("probability")
        )

    def score(self, transactions_df: DataFrame) -> DataFrame:
        """Return the scorable rows with their fraud ``probability``."""
        return self.score_all(
            transactions_df.filter(self.encoder.features.is_scorable())
        )

    def raw_scores(self, transactions_df: DataFrame) -> DataFrame:
        """Return the output of ``score`` plus the raw predictions ``raw_genuine`` and ``raw_fraud``.

        These are the summed tree votes per class for a random forest, and the negated margin and margin for boosting.
        Prefer this method for large tables: after about a second of setup in the shared directory, shallow forests
        are scored with vectorized vote lookups.
        """
        return self._classify(
            self.encoder.encode(transactions_df), keep=transactions_df.columns
        )

    def score_examples(self, examples_df: DataFrame) -> DataFrame:
        """Score training examples, returning ``is_fraud`` and ``probability`` for each source row they represent."""
        feature_columns = {
            name: col("values")[i] for i, name in enumerate(self.encoder.features.slots)
        }
        encoded_df = examples_df.withColumn(
            "values", prevent_pushdown(vector_to_array(col("features")))
        ).withColumns(feature_columns)
        return self._classify(encoded_df, keep=["label", "copies"]).select(
            col("label").cast("int").alias("is_fraud"),
            explode(array_repeat("probability", col("copies"))).alias("probability"),
        )

    def _classify(self, encoded_df: DataFrame, keep: list[str]) -> DataFrame:
        if is_shallow_forest(self.classifier):
            count_votes = build_vote_counter(encoded_df.sparkSession, self.classifier)
            raw = col("rawPrediction")
            predictions_df = encoded_df.withColumn(
                "rawPrediction",
                prevent_pushdown(count_votes(*self.encoder.features.slots)),
            )
            probability = raw[1] / (raw[0] + raw[1])
        else:
            predictions_df = self.classifier.transform(encoded_df)
            raw = vector_to_array(col("rawPrediction"))
            probability = vector_to_array(col("probability"))[1]
        score_columns = [
            raw[0].alias("raw_genuine"),
            raw[1].alias("raw_fraud"),
            probability.alias("probability"),
        ]
        return predictions_df.select(*keep, *score_columns)
