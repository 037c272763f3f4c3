"""Diagnostics for trained models: loss curves and feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.transactions import is_labelled, label
from tillwatch.models.features import SMALL
from tillwatch.models.fraud_model import FraudModel
from tillwatch.session import map_concurrently, create_small_dataframe

_LOSS_FIELDS = {
    "round_no": "int",
    "n_train": "bigint",
    "n_test": "bigint",
    "train_loss": "double",
    "test_loss": "double",
    "is_best": "boolean",
}
_IMPORTANCE_FIELDS = {
    "feature": "string",
    "slot": "int",
    "in_small_set": "boolean",
    "importance": "double",
    "position": "int",
}


def loss_curve(model: FraudModel, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the mean train and test log loss after each boosting iteration.

    One pass over a dataset yields all its losses. The best iteration is the earliest with the lowest test loss.
    """
    n_trees = model.classifier.getNumTrees

    def compute_count_and_losses(df: DataFrame) -> tuple[int, list[float | None]]:
        valid_df = df.filter(is_labelled() & model.encoder.features.is_scorable())
        n_rows = valid_df.count()
        if not n_rows:
            return 0, [None] * n_trees
        encoded_df = model.encoder.encode_all(valid_df)
        examples_df = encoded_df.select(
            label().alias("label"), lit(1.0).alias("weight"), "features"
        )
        # Spark reports the deviance, which is twice the log loss.
        return n_rows, [
            deviance / 2
            for deviance in model.classifier.evaluateEachIteration(examples_df)
        ]

    spark = train_df.sparkSession
    (n_train, train_losses), (n_test, test_losses) = map_concurrently(
        spark, compute_count_and_losses, [train_df, test_df]
    )
    best_index = test_losses.index(min(test_losses)) if n_test else 0
    rows = [
        (i + 1, n_train, n_test, train_losses[i], test_losses[i], i == best_index)
        for i in range(n_trees)
    ]
    return create_small_dataframe(spark, rows, _LOSS_FIELDS)


def feature_importance(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Rank the model's features by impurity-based importance."""
    names = model.encoder.features.slots
    importances = model.classifier.featureImportances.toArray().tolist()
    ranked_slots = sorted(
        range(len(names)), key=lambda slot: (-importances[slot], slot)
    )
    rows = [
        (names[slot], slot, names[slot] in SMALL.slots, importances[slot], rank)
        for rank, slot in enumerate(ranked_slots, start=1)
    ]
    return create_small_dataframe(spark, rows, _IMPORTANCE_FIELDS)
