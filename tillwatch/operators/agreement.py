"""Pairwise agreement between the models in a score log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by

from tillwatch.functions.scores import ALERT_THRESHOLD, is_scored


def compare_scorers(score_log_df: DataFrame) -> DataFrame:
    """Compare alerts and probabilities for each pair of models on the transactions both scored.

    Retries are deduplicated first, with map-side partial aggregation. Each transaction therefore enters the join
    with one row per model, however often it was scored, and pairs are partially aggregated within the join task.
    """
    latest_scores_df = (
        score_log_df.filter(is_scored() & col("trans_num").isNotNull())
        .groupBy("trans_num", "model")
        .agg(max_by("probability", "score_id"))
    )
    left_df, right_df = (
        latest_scores_df.toDF("trans_num", f"model_{suffix}", f"score_{suffix}")
        for suffix in "ab"
    )
    flagged_by_a = col("score_a") > ALERT_THRESHOLD
    flagged_by_b = col("score_b") > ALERT_THRESHOLD
    return (
        left_df.join(right_df.hint("merge"), "trans_num")
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("n_shared"),
            count_if(flagged_by_a & flagged_by_b).alias("n_both"),
            count_if(flagged_by_a & ~flagged_by_b).alias("n_only_a"),
            count_if(~flagged_by_a & flagged_by_b).alias("n_only_b"),
            count_if(~flagged_by_a & ~flagged_by_b).alias("n_neither"),
            avg(F.abs(col("score_a") - col("score_b"))).alias("mean_gap"),
        )
    )
