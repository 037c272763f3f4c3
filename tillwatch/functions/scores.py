"""Column expressions for scored transactions: rows with a ``probability`` and, once labelled, ``is_fraud``.

The same expressions apply to scores logged by external scorers and scores from this library's own models.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count_if, lit, try_divide, when

from tillwatch.functions.transactions import is_fraud, is_genuine, is_labelled

ALERT_THRESHOLD = 0.5

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")
RATIO_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "specificity",
    "false_negative_rate",
    "false_positive_rate",
    "f1",
)

# Decimal places in published reports.
RATIO_DECIMALS = 5
AUC_DECIMALS = 4
PERCENT_DECIMALS = 4


def is_finite(col_name: str) -> Column:
    """Return whether a double column is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = col(col_name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_scored() -> Column:
    """Return whether scoring produced a finite probability."""
    return is_finite("probability")


def is_flagged(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether the probability is finite and strictly above the alert threshold."""
    return is_scored() & (col("probability") > threshold)


def is_evaluable() -> Column:
    """Return whether the row has both a score and a ground-truth label."""
    return is_scored() & is_labelled()


def prediction() -> Column:
    """Return the predicted class: 1 if flagged, 0 if not, or null if the row has no score."""
    return when(is_scored(), is_flagged().cast("int"))


def confusion_conditions() -> dict[str, Column]:
    """Return the row predicate for each cell of the confusion matrix."""
    predicted_negative = is_scored() & ~is_flagged()
    return {
        "tp": is_flagged() & is_fraud(),
        "fp": is_flagged() & is_genuine(),
        "tn": predicted_negative & is_genuine(),
        "fn": predicted_negative & is_fraud(),
    }


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that compute the confusion matrix in one pass."""
    return [
        count_if(condition).alias(cell)
        for cell, condition in confusion_conditions().items()
    ]


def total_amount(condition: Column) -> Column:
    """Sum the finite amounts of rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition & is_finite("amt"), col("amt"))), lit(0.0))


def ratio_metric(name: str) -> Column:
    """Compute one of ``RATIO_METRICS`` from confusion matrix counts. A zero denominator yields null.

    Accuracy divides by ``n_rows``, so rows that could not be evaluated lower it.
    """
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    fractions = {
        "accuracy": (tp + tn, col("n_rows")),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "specificity": (tn, tn + fp),
        "false_negative_rate": (fn, tp + fn),
        "false_positive_rate": (fp, tn + fp),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return try_divide(*fractions[name])


def ratio_metrics(*names: str, decimals: int | None = None) -> list[Column]:
    """Return the named metric columns, rounded once (half to even) if ``decimals`` is given."""
    if decimals is None:
        return [ratio_metric(name).alias(name) for name in names]
    return [bround(ratio_metric(name), decimals).alias(name) for name in names]
