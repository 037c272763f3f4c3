"""Jobs that train the candidate models on the labelled history and evaluate them."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.scores import (
    CONFUSION_CELLS,
    RATIO_DECIMALS,
    is_scored,
    prediction,
    ratio_metrics,
)
from tillwatch.functions.transactions import TEST, TRAIN, is_fraud, label
from tillwatch.models import diagnostics, evaluation, selection
from tillwatch.models.candidates import (
    BOOSTED_SMALL,
    FOREST_FULL,
    FOREST_SMALL,
    Candidate,
)
from tillwatch.models.explanation import alert_contributions, rule_table
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.promotion import ModelRegistry, run_champion_challenger
from tillwatch.models.training import train_each
from tillwatch.operators.losses import losses_before_first_alert
from tillwatch.operators.preparation import filter_split
from tillwatch.operators.reshape import union_by_name
from tillwatch.plans.inputs import (
    load_cleaned_history,
    held_out_rows,
    load_history_for_scoring,
    model_path,
    train_rows,
    train_on_history,
)
from tillwatch.sources.tables import FEED, load_table, repartition_if_needed
from tillwatch.storage import output_path, write_table

# Feed batches up to and including this one are labelled in time for retraining. Later ones are used for evaluation.
LAST_DELIVERY_FOR_RETRAINING = 6


def train_forest_full(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train the random forest on all 15 features, save it and score the train and test splits.

    The model is saved to ``path``, which defaults to ``forest_full`` under ``inputs.model_path``.
    """
    return _train_save_and_score(spark, data_dir, FOREST_FULL, path)


def train_forest_small(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Like ``train_forest_full``, but for ``forest_small``, the six-feature random forest."""
    return _train_save_and_score(spark, data_dir, FOREST_SMALL, path)


def train_boosted_small(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Like ``train_forest_full``, but for ``boosted_small``, the six-feature gradient-boosted trees model."""
    return _train_save_and_score(spark, data_dir, BOOSTED_SMALL, path)


def raw_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history with all three candidates, returning raw predictions (votes or margins) and probabilities."""
    history_df = load_history_for_scoring(spark, data_dir)
    scored_df = union_by_name(
        model.raw_scores(history_df).withColumn("model", lit(name))
        for name, model in train_each(
            train_rows(spark, data_dir), lambda _, model: model
        ).items()
    )
    prediction_columns = [
        "raw_genuine",
        "raw_fraud",
        "probability",
        prediction().alias("prediction"),
    ]
    return scored_df.select(
        "model", "trans_num", "side", "amt", label().alias("label"), *prediction_columns
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three candidates, evaluate each on the training set and mark the best."""
    train_df = train_rows(spark, data_dir)
    return evaluation.comparison_report(spark, _evaluate_candidates(train_df, train_df))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the boosted model on the test split, and print ten scored and ten flagged rows."""
    model = train_on_history(spark, data_dir, BOOSTED_SMALL)
    scored_df = evaluation.score_holdout(model, held_out_rows(spark, data_dir))
    evaluation.show_samples(scored_df)
    return evaluation.holdout_report(scored_df)


def evaluate_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three candidates on labelled feed transactions from after the training period."""
    feed_df = repartition_if_needed(load_table(spark, data_dir, FEED))
    metrics_df = evaluation.metrics_by_model(
        spark, _evaluate_candidates(train_rows(spark, data_dir), feed_df)
    )
    ratio_columns = ratio_metrics("precision", "recall", decimals=RATIO_DECIMALS)
    return metrics_df.select(
        "model", "n_rows", "n_fraud", *CONFUSION_CELLS, *ratio_columns, "roc_auc"
    )


def fraud_before_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss before the full forest's first alert for each defrauded card in the feed."""
    model = train_on_history(spark, data_dir, FOREST_FULL)
    return losses_before_first_alert(
        model.score_all(load_table(spark, data_dir, FEED).filter(is_fraud()))
    )


def select_model_on_validation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Select the best candidate on the validation set, test only that model and save it for streaming.

    The model is saved to ``path``, which defaults to ``selected`` under ``inputs.model_path``.
    """
    best_model, report_df = selection.select_on_validation(
        load_cleaned_history(spark, data_dir)
    )
    best_model.save(path or model_path(spark, data_dir, "selected"))
    return report_df


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the full forest with the early feed batches, and promote it only if it performs better on later ones.

    Both models are registered in the ``ModelRegistry`` at the output path ``registry``.
    """
    feed_df = load_table(spark, data_dir, FEED)
    is_retraining_batch = col("batch_no") <= LAST_DELIVERY_FOR_RETRAINING
    registry = ModelRegistry(spark, output_path(spark, data_dir, "registry"))
    return run_champion_challenger(
        registry,
        FOREST_FULL,
        train_rows(spark, data_dir),
        feed_df.filter(is_retraining_batch),
        feed_df.filter(~is_retraining_batch),
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC with three-fold cross-validation on the train split."""
    return selection.cross_validate(train_rows(spark, data_dir))


def train_weighted_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted model's test metrics with and without class weights to offset class imbalance."""
    return selection.compare_weighting(
        train_rows(spark, data_dir), held_out_rows(spark, data_dir), BOOSTED_SMALL
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test loss per boosting round, to help choose the number of trees."""
    model = train_on_history(spark, data_dir, BOOSTED_SMALL)
    history_df = load_history_for_scoring(spark, data_dir)
    return diagnostics.loss_curve(
        model, filter_split(history_df, TRAIN), filter_split(history_df, TEST)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full forest's features by importance, to show what the six-feature models omit."""
    return diagnostics.feature_importance(
        spark, train_on_history(spark, data_dir, FOREST_FULL)
    )


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full forest's split rules to an audit table, with holdout row and fraud counts per node."""
    rules_df = rule_table(
        train_on_history(spark, data_dir, FOREST_FULL), held_out_rows(spark, data_dir)
    )
    return write_table(rules_df, output_path(spark, data_dir, "forest_rules"))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each of the full forest's feed alerts by attributing its probability to the 15 features."""
    model = train_on_history(spark, data_dir, FOREST_FULL)
    return alert_contributions(
        model, load_table(spark, data_dir, FEED), keep=["arrival_no"]
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed without its labels, using only a saved and reloaded boosted model, and write the scores."""
    path = train_on_history(spark, data_dir, BOOSTED_SMALL).save(
        model_path(spark, data_dir, "batch_scorer")
    )
    model = FraudModel.load(path)
    scored_df = model.score_all(
        repartition_if_needed(load_table(spark, data_dir, FEED)).drop("is_fraud")
    ).select(
        "arrival_no",
        "trans_num",
        is_scored().alias("scored"),
        "probability",
        prediction().alias("prediction"),
    )
    return write_table(scored_df, output_path(spark, data_dir, "scores"))


def _evaluate_candidates(train: DataFrame, eval_df: DataFrame) -> dict[str, Row]:
    return train_each(train, lambda _, model: evaluation.evaluate_model(model, eval_df))


def _train_save_and_score(
    spark: SparkSession, data_dir: str, candidate: Candidate, path: str | None
) -> DataFrame:
    model = train_on_history(spark, data_dir, candidate)
    model.save(path or model_path(spark, data_dir, candidate.name))
    return model.score(load_history_for_scoring(spark, data_dir)).select(
        "trans_num",
        "side",
        "amt",
        label().alias("label"),
        "probability",
        prediction().alias("prediction"),
    )
