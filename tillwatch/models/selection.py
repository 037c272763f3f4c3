"""Model selection on held-out data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from tillwatch.functions.scores import CONFUSION_CELLS
from tillwatch.functions.transactions import TRAIN_PERCENT, is_labelled, split_bucket
from tillwatch.models.candidates import CANDIDATES, Candidate
from tillwatch.models.evaluation import (
    evaluate_model,
    evaluate_by_condition,
    metrics_table,
)
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import TrainingSet, compute_training_stats, train_each
from tillwatch.session import map_concurrently, create_small_dataframe, run_concurrently

# Split buckets below this are used for fitting; the remaining 20% of the training split is used for validation.
FIT_PERCENT = 56
N_FOLDS = 3

_SELECTION_FIELDS = {
    "model": "string",
    "n_fit": "bigint",
    "n_validation": "bigint",
    "n_test": "bigint",
    "fit_auc": "double",
    "validation_auc": "double",
    "is_best": "boolean",
    "test_auc": "double",
}


def select_on_validation(
    cleaned_df: DataFrame, candidates: Sequence[Candidate] = CANDIDATES
) -> tuple[FraudModel, DataFrame]:
    """Return the model with the highest validation ROC AUC and a report with one row per candidate.

    Only the selected model is evaluated on the test split, so its test AUC is free of selection bias.
    """
    spark = cleaned_df.sparkSession
    bucket = split_bucket()
    in_fit_split = bucket < FIT_PERCENT
    train_df = cleaned_df.filter(bucket < TRAIN_PERCENT)
    test_df = cleaned_df.filter(bucket >= TRAIN_PERCENT)

    fit_metrics, validation_metrics = {}, {}

    def record_metrics(name: str, model: FraudModel) -> FraudModel:
        fit_metrics[name], validation_metrics[name] = evaluate_by_condition(
            model, train_df, in_fit_split
        )
        return model

    models = train_each(cleaned_df.filter(in_fit_split), record_metrics, candidates)
    validation_aucs = {name: validation_metrics[name].roc_auc for name in models}
    best_name = min(
        models,
        key=lambda name: (
            validation_aucs[name] is None,
            -(validation_aucs[name] or 0),
            name,
        ),
    )

    scorable_counts = [
        count_if(candidate.features.is_scorable()).alias(candidate.name)
        for candidate in candidates
    ]
    test_counts_df = test_df.filter(is_labelled()).agg(*scorable_counts)
    n_test, test_metrics = run_concurrently(
        spark, test_counts_df.first, lambda: evaluate_model(models[best_name], test_df)
    )
    report_rows = [
        (
            name,
            fit_metrics[name].n_rows,
            validation_metrics[name].n_rows,
            n_test[name],
            fit_metrics[name].roc_auc,
            validation_aucs[name],
            name == best_name,
            test_metrics.roc_auc if name == best_name else None,
        )
        for name in models
    ]
    return models[best_name], create_small_dataframe(
        spark, report_rows, _SELECTION_FIELDS
    )


def cross_validate(
    train_df: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    n_folds: int = N_FOLDS,
    folds_at_once: int = N_FOLDS,
) -> DataFrame:
    """Compute each candidate's ROC AUC per fold, fitting the encoder and classifier on the remaining folds.

    Folds are assigned by split bucket, so duplicate transactions always land in the same fold. Up to ``folds_at_once``
    folds run concurrently, and training jobs are queued if the cluster cannot cache all their inputs at once.
    """
    spark = train_df.sparkSession
    fold_column = split_bucket() % n_folds

    def evaluate_fold(fold: int) -> dict[str, Row]:
        validation_df = train_df.filter(fold_column == fold)
        return train_each(
            train_df.filter(fold_column != fold),
            lambda _, model: evaluate_model(model, validation_df),
            candidates,
        )

    metrics_by_fold = map_concurrently(
        spark, evaluate_fold, range(n_folds), folds_at_once
    )
    results = {
        (name, fold): metrics_by_fold[fold][name]
        for fold in range(n_folds)
        for name in metrics_by_fold[fold]
    }
    model_window = Window.partitionBy("model")
    return metrics_table(spark, results, {"model": "string", "fold": "int"}).select(
        "model",
        "fold",
        (F.sum("n_rows").over(model_window) - col("n_rows")).alias("n_fit"),
        col("n_rows").alias("n_held"),
        col("n_fraud").alias("n_held_fraud"),
        "roc_auc",
        avg("roc_auc").over(model_window).alias("mean_auc"),
    )


def compare_weighting(
    train_df: DataFrame, test_df: DataFrame, candidate: Candidate
) -> DataFrame:
    """Train the candidate with and without class weights, and evaluate both variants on ``test_df``."""
    spark = train_df.sparkSession
    variants = {
        "plain": replace(candidate, balanced=False),
        "weighted": replace(candidate, balanced=True),
    }
    (stats,) = compute_training_stats(train_df, [candidate.features])
    training_set = TrainingSet.build(train_df, stats)
    metrics = map_concurrently(
        spark,
        lambda variant: evaluate_model(training_set.fit(variant), test_df),
        variants.values(),
    )
    variant_keys = [
        (name, *stats.class_weights(variant)) for name, variant in variants.items()
    ]
    key_fields = {
        "variant": "string",
        "fraud_weight": "double",
        "genuine_weight": "double",
    }
    report_df = metrics_table(spark, dict(zip(variant_keys, metrics)), key_fields)
    return report_df.select(
        *key_fields, "n_rows", "n_fraud", *CONFUSION_CELLS, "roc_auc"
    )
