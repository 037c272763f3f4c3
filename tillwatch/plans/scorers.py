"""Model evaluation reports over the score log. Retries are not deduplicated unless a report says otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from tillwatch.functions.scores import is_flagged, is_evaluable, ratio_metrics
from tillwatch.functions.transactions import transaction_month
from tillwatch.operators import agreement, alerts, confusion, curves, losses
from tillwatch.schema import EVENT_TIME
from tillwatch.sources.tables import SCORE_LOG, load_table

QUANTILE_PER_MILLES = (100, 500, 900, 990, 999)
FALSE_ALERTS_PER_MILLE = (1, 5, 10, 50)
ALERT_COSTS = (5, 25, 100)

_BY_MODEL = ["model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount for each cell of each model's confusion matrix."""
    return confusion.confusion_cells(_load_score_log(spark, data_dir), _BY_MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall, specificity, error rates and F1."""
    return confusion.confusion_ratios(_load_score_log(spark, data_dir), _BY_MODEL)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's classification metrics by merchant category and by hour of day."""
    dimensions = {"category": col("category"), "hour": hour(EVENT_TIME)}
    return confusion.confusion_by_segment(
        _load_score_log(spark, data_dir), _BY_MODEL, dimensions
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _compute_curve_metrics(_load_score_log(spark, data_dir), _BY_MODEL).select(
        "model", "n_fraud", "n_genuine", "roc_auc"
    )


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's ROC AUC, to separate real differences from sampling noise."""
    return curves.roc_intervals(
        curves.exact_curve(_load_score_log(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve."""
    metrics_df = _compute_curve_metrics(_load_score_log(spark, data_dir), _BY_MODEL)
    return metrics_df.select(
        "model", col("n_rows").alias("n_rated"), "n_fraud", "pr_auc"
    )


def curve_areas_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC and PR AUC from about 1000 bins, without shuffling the scores."""
    return curves.curve_areas(
        curves.binned_curve(_load_score_log(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall curves, with one point per distinct score."""
    return curves.curve_rates(
        curves.exact_curve(_load_score_log(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, and include the default threshold's F1 for comparison."""
    return curves.best_f1(_load_score_log(spark, data_dir), _BY_MODEL)


def alert_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best recall within a budget of 1, 5, 10 or 50 false positives per 1000 genuine payments."""
    return curves.operating_points(
        _load_score_log(spark, data_dir), _BY_MODEL, FALSE_ALERTS_PER_MILLE
    )


def cost_optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's net savings at a handling cost of 5, 25 or 100 per alert."""
    return losses.find_cost_optimal_thresholds(
        _load_score_log(spark, data_dir), _BY_MODEL, ALERT_COSTS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed fraud rates in ten bins from 0 to 1."""
    return confusion.calibration(_load_score_log(spark, data_dir), _BY_MODEL)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's score quantiles by label, to help choose a threshold for a target error rate."""
    return curves.score_quantiles(
        _load_score_log(spark, data_dir), _BY_MODEL, QUANTILE_PER_MILLES
    )


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, precision and recall by transaction month, to detect degradation."""
    evaluable_df = _load_score_log(spark, data_dir).filter(
        is_evaluable() & col(EVENT_TIME).isNotNull()
    )
    keys = ["model", "month_start"]
    metrics_df = _compute_curve_metrics(
        evaluable_df.withColumn("month_start", transaction_month()), keys
    )
    n_flagged = (col("tp") + col("fp")).alias("n_flagged")
    return metrics_df.select(
        *keys,
        "n_rows",
        "n_fraud",
        n_flagged,
        *ratio_metrics("precision", "recall"),
        "roc_auc"
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alerts of each pair of models, using each model's latest score per transaction."""
    return agreement.compare_scorers(_load_score_log(spark, data_dir))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score log record that flags its transaction as fraud."""
    flagged_df = _load_score_log(spark, data_dir).filter(is_flagged())
    return alerts.select_inspection_columns(
        flagged_df, keep=["score_id", "model"]
    ).drop("prediction")


def scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first ten scores and first ten alerts for manual inspection."""
    return alerts.get_earliest_samples(_load_score_log(spark, data_dir))


def latest_alerts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 latest alerts, along with its total alert count."""
    return alerts.get_latest_alerts_by_model(_load_score_log(spark, data_dir))


def top_alert_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchants by alert count for each model."""
    return alerts.get_top_alert_merchants(_load_score_log(spark, data_dir))


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SCORE_LOG)


def _compute_curve_metrics(scores: DataFrame, keys: list[str]) -> DataFrame:
    return curves.curve_metrics(curves.exact_curve(scores, keys), keys)
