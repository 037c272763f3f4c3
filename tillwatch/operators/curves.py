"""ROC and precision-recall curves of scored transactions, for any number of groups at once.

A *curve* DataFrame has one row per group and ``threshold``:

* ``n_fraud`` and ``n_genuine``: counts of evaluable rows at this threshold;
* ``tp`` and ``fp``: cumulative counts at or above this threshold;
* ``n_fraud_total`` and ``n_genuine_total``: totals for the group.

Non-evaluable rows collapse into one zero-count point with a null threshold, so a group appears in reports even if
it has no evaluable rows. Each point is self-contained, so every summary is a simple aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    flatten,
    get,
    greatest,
    kll_sketch_get_n_double,
    least,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillwatch.functions.scores import (
    ALERT_THRESHOLD,
    is_evaluable,
    ratio_metric,
    ratio_metrics,
)
from tillwatch.functions.transactions import is_fraud, is_genuine
from tillwatch.operators.ordering import running_totals
from tillwatch.operators.reshape import explode_entries
from tillwatch.operators.sketches import quantile_sketches, quantiles
from tillwatch.storage import materialize

CURVE_BINS = 1000

# Maximum number of bin edges to broadcast across all groups (32 MB).
MAX_BROADCAST_EDGES = 4_000_000

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def exact_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a curve with one point per distinct score. Ties are aggregated before the first shuffle."""
    points_df = _count_classes(scores_df, keys, col("probability"))
    cumulative_df = running_totals(
        points_df, keys, [desc("threshold")], ["n_fraud", "n_genuine"]
    )
    return cumulative_df.withColumnsRenamed(
        {"n_fraud_so_far": "tp", "n_genuine_so_far": "fp"}
    )


def binned_curve(
    scores_df: DataFrame,
    keys: Sequence[str],
    n_bins: int = CURVE_BINS,
    max_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Build a curve of about ``n_bins`` points per group, in two scans that shuffle only sketches and counts.

    Half of the bin edges are quantiles of fraud scores and half of genuine scores, and a score equal to an edge
    gets its own bin. A bin with multiple distinct scores therefore holds at most ``4 / n_bins`` of either
    class, regardless of class imbalance or score distribution. Thresholds are bin indices.

    Edges for the largest groups are broadcast, up to ``max_edges`` in total. The remaining groups use a
    shuffle join, where skew is bounded because each is smaller than every broadcast group.
    """
    n_steps = n_bins // 4
    fractions = [step / n_steps for step in range(n_steps + 1)]
    class_conditions = {"fraud": is_fraud(), "genuine": is_genuine()}
    class_scores = {
        name: when(condition, col("probability"))
        for name, condition in class_conditions.items()
    }
    class_edges = array_compact(
        array(*(quantiles(name, fractions) for name in class_conditions))
    )
    all_edges = sort_array(array_distinct(flatten(class_edges)))
    n_evaluable = sum(kll_sketch_get_n_double(name) for name in class_conditions)
    keyed_df = scores_df.withColumn("group", struct(*keys))
    # Edges only need to be accurate to a fraction of a bin.
    sketches_df = quantile_sketches(
        keyed_df.filter(is_evaluable()), ["group"], class_scores, size=2 * n_bins
    )
    edges_df = materialize(
        sketches_df.select(
            "group", all_edges.alias("edges"), n_evaluable.alias("n_rated")
        ),
        "bin-edges",
    )

    edges_per_group = 2 * (n_steps + 1)
    n_broadcast_groups = max_edges // edges_per_group
    joined_df = keyed_df.join(
        broadcast(edges_df.orderBy(desc("n_rated"), "group").limit(n_broadcast_groups)),
        "group",
        "left",
    )
    if edges_df.count() > n_broadcast_groups:
        is_missing_edges = is_evaluable() & col("edges").isNull()
        shuffle_joined_df = (
            joined_df.filter(is_missing_edges)
            .select(*keyed_df.columns)
            .join(edges_df, "group")
        )
        joined_df = joined_df.filter(~is_missing_edges).unionByName(shuffle_joined_df)

    # Count the edges at or below each score with an unrolled binary search.
    joined_df = joined_df.withColumn("n_below", lit(0))
    for bit in reversed(range(edges_per_group.bit_length())):
        probe_index = col("n_below") + (1 << bit)
        is_at_or_above_edge = try_element_at("edges", probe_index) <= col("probability")
        joined_df = joined_df.withColumn(
            "n_below", when(is_at_or_above_edge, probe_index).otherwise(col("n_below"))
        )
    is_on_edge = get("edges", col("n_below") - 1).eqNullSafe(col("probability"))
    bins_df = _count_classes(
        joined_df, keys, (2 * col("n_below") - is_on_edge.cast("int")).cast("double")
    )

    cumulative_window = Window.partitionBy(*keys).orderBy(desc("threshold"))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.withColumns(
        {
            "tp": F.sum("n_fraud").over(cumulative_window),
            "fp": F.sum("n_genuine").over(cumulative_window),
            "n_fraud_total": F.sum("n_fraud").over(group_window),
            "n_genuine_total": F.sum("n_genuine").over(group_window),
        }
    )


def curve_rates(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and false positive rate at each threshold for plotting."""
    return curve_df.filter(col("threshold").isNotNull()).select(
        *keys,
        "threshold",
        "tp",
        "fp",
        ratio_metric("precision").alias("precision"),
        try_divide("tp", "n_fraud_total").alias("recall"),
        try_divide("fp", "n_genuine_total").alias("false_positive_rate"),
    )


def curve_areas(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_fraud``, ``n_genuine``, ``roc_auc`` and ``pr_auc`` for each group."""
    return curve_df.groupBy(*keys).agg(*_class_count_and_auc_columns())


def curve_metrics(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's evaluable ``n_rows``, ``curve_areas`` and confusion matrix at ``ALERT_THRESHOLD``.

    Requires an exact curve. Deriving the matrix from the curve avoids scoring the rows twice.
    """
    is_alert = col("threshold") > ALERT_THRESHOLD
    n_fraud = col("n_fraud")
    n_genuine = col("n_genuine")
    return curve_df.groupBy(*keys).agg(
        _sum_or_zero(n_fraud + n_genuine).alias("n_rows"),
        *_class_count_and_auc_columns(),
        _sum_or_zero(when(is_alert, n_fraud)).alias("tp"),
        _sum_or_zero(when(is_alert, n_genuine)).alias("fp"),
        _sum_or_zero(when(~is_alert, n_genuine)).alias("tn"),
        _sum_or_zero(when(~is_alert, n_fraud)).alias("fn"),
    )


def roc_intervals(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, its ``standard_error`` and its 95% confidence interval for each group of an exact curve.

    Uses the method of DeLong, DeLong and Clarke-Pearson (1988). A row's placement value is the fraction of the
    other class it is correctly ranked against. AUC is the mean of these values, and the standard error comes
    from their variance, which requires at least two rows per class.
    """
    tp, fp, n_fraud, n_genuine = map(col, ("tp", "fp", "n_fraud", "n_genuine"))
    placements = {
        "n_fraud": 1 - try_divide(fp - n_genuine / 2, "n_genuine_total"),
        "n_genuine": try_divide(tp - n_fraud / 2, "n_fraud_total"),
    }
    mean_squares = [
        try_divide(F.sum(col(name) * placement**2), F.sum(name)).alias(f"{name}_square")
        for name, placement in placements.items()
    ]
    auc = col("roc_auc")
    standard_error = col("standard_error")
    variance = sum(
        try_divide(F.abs(col(f"{name}_square") - auc**2), col(name) - 1)
        for name in placements
    )
    bounds = {
        "low": greatest(auc - Z_95 * standard_error, lit(0)),
        "high": least(auc + Z_95 * standard_error, lit(1)),
    }
    return (
        curve_df.groupBy(*keys)
        .agg(*_class_count_and_auc_columns(), *mean_squares)
        .select(*keys, *placements, "roc_auc", sqrt(variance).alias("standard_error"))
        .withColumns(
            {
                name: when(standard_error.isNotNull(), bound)
                for name, bound in bounds.items()
            }
        )
    )


def best_f1(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group with fraud, find the highest threshold that maximizes F1, and the F1 at ``ALERT_THRESHOLD``."""
    candidates_df = (
        exact_curve(scores_df.filter(is_evaluable()), keys)
        .filter(col("n_fraud_total") > 0)
        .withColumn("fn", col("n_fraud_total") - col("tp"))
        .withColumn("f1", ratio_metric("f1"))
    )
    flagged_threshold = when(col("threshold") > ALERT_THRESHOLD, col("threshold"))
    return (
        candidates_df.groupBy(*keys)
        .agg(
            F.max(struct("f1", "threshold", "tp", "fp", "fn")).alias("best"),
            coalesce(min_by("f1", flagged_threshold), lit(0.0)).alias("default_f1"),
        )
        .select(
            *keys,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "default_f1",
        )
    )


def operating_points(
    scores_df: DataFrame, keys: Sequence[str], budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find the highest threshold that maximizes recall for each group and false positive budget.

    A budget is the number of false positives allowed per 1000 genuine rows. If no fraud can be detected
    within the budget, nothing should be flagged and the threshold is null.
    """
    point = struct("tp", "threshold", "fp")
    budget_aggregations = {}
    for budget in budgets_per_mille:
        is_feasible = (col("tp") > 0) & (
            1000 * col("fp") <= budget * col("n_genuine_total")
        )
        budget_aggregations[budget] = {
            "best": F.max(when(is_feasible, point)),
            "n_fraud": F.sum("n_fraud"),
        }
    best_points_df = (
        exact_curve(scores_df.filter(is_evaluable()), keys)
        .groupBy(*keys)
        .agg(explode_entries("per_mille", budget_aggregations))
    )
    return (
        best_points_df.select(
            *keys, "per_mille", "best.threshold", "best.tp", "best.fp", "n_fraud"
        )
        .fillna(0, ["tp", "fp"])
        .withColumn("fn", col("n_fraud") - col("tp"))
        .select(
            *keys,
            "per_mille",
            "threshold",
            "tp",
            "fp",
            "fn",
            *ratio_metrics("precision", "recall"),
        )
    )


def score_quantiles(
    scores_df: DataFrame, keys: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Estimate each group's score quantiles separately for fraud and genuine rows."""
    sketches_df = quantile_sketches(
        scores_df.filter(is_evaluable()),
        [*keys, "is_fraud"],
        {"sketch": col("probability")},
    )
    quantiles_df = sketches_df.withColumns(
        {
            "n_rows": kll_sketch_get_n_double("sketch"),
            "scores": quantiles(
                "sketch", [per_mille / 1000 for per_mille in per_milles]
            ),
        }
    )
    estimates = {
        per_mille: {"n_rows": col("n_rows"), "score": col("scores")[index]}
        for index, per_mille in enumerate(per_milles)
    }
    return quantiles_df.select(
        *keys, "is_fraud", explode_entries("per_mille", estimates)
    )


def _count_classes(
    scores_df: DataFrame, keys: Sequence[str], threshold: Column
) -> DataFrame:
    return scores_df.groupBy(
        *keys, when(is_evaluable(), threshold).alias("threshold")
    ).agg(
        count_if(is_evaluable() & is_fraud()).alias("n_fraud"),
        count_if(is_evaluable() & is_genuine()).alias("n_genuine"),
    )


def _class_count_and_auc_columns() -> list[Column]:
    """Return class count and trapezoidal AUC aggregates. Subtracting a point's own counts gives the previous point."""
    tp, fp, n_fraud, n_genuine = map(col, ("tp", "fp", "n_fraud", "n_genuine"))
    precision = ratio_metric("precision")
    previous_precision = coalesce(
        try_divide(tp - n_fraud, tp + fp - n_fraud - n_genuine), precision
    )
    # Use doubles because the pair count overflows a 64-bit integer at about 20 billion rows.
    n_pairs = F.sum(n_fraud).cast("double") * F.sum(n_genuine)
    return [
        _sum_or_zero(n_fraud).alias("n_fraud"),
        _sum_or_zero(n_genuine).alias("n_genuine"),
        try_divide(F.sum(n_genuine * (tp - n_fraud / 2)), n_pairs).alias("roc_auc"),
        try_divide(
            F.sum(n_fraud * (precision + previous_precision) / 2), F.sum(n_fraud)
        ).alias("pr_auc"),
    ]


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
