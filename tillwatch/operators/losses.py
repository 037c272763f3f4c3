"""Financial impact of fraud alerts.

Amounts are summed as whole cents in doubles. Totals are exact up to 90 trillion, and integer overflow cannot occur.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    min_by,
    rint,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.scores import (
    ALERT_THRESHOLD,
    is_finite,
    is_flagged,
    is_evaluable,
)
from tillwatch.functions.transactions import is_fraud
from tillwatch.operators.ordering import running_totals
from tillwatch.operators.reshape import explode_entries
from tillwatch.schema import EVENT_TIME

_CENTS_PER_UNIT = 100


def find_cost_optimal_thresholds(
    scores_df: DataFrame, keys: Sequence[str], alert_costs: Sequence[int]
) -> DataFrame:
    """Find the highest threshold that maximizes net savings for each group and per-alert handling cost.

    Net savings are the fraud amount at or above a threshold minus the cost of its alerts. If they are never
    positive, nothing should be flagged and the threshold is null. ``default_saving`` uses ``ALERT_THRESHOLD``.
    """
    points_df = (
        scores_df.filter(is_evaluable())
        .groupBy(*keys, col("probability").alias("threshold"))
        .agg(count("*").alias("n_rows"), F.sum(_fraud_amount_cents()).alias("stolen"))
    )
    n_alerts = col("n_rows_so_far")
    detected_cents = col("stolen_so_far")
    flagged_threshold = when(col("threshold") > ALERT_THRESHOLD, col("threshold"))
    cost_aggregations = {}
    for cost in alert_costs:
        net_savings = detected_cents - _CENTS_PER_UNIT * cost * n_alerts
        point = struct(
            net_savings.alias("saving"),
            "threshold",
            n_alerts.alias("n_alerts"),
            detected_cents.alias("caught"),
        )
        cost_aggregations[cost] = {
            "best": F.max(when(net_savings > 0, point)),
            "usual": min_by(net_savings, flagged_threshold),
        }
    return (
        running_totals(points_df, keys, [desc("threshold")], ["n_rows", "stolen"])
        .groupBy(*keys)
        .agg(explode_entries("alert_cost", cost_aggregations))
        .select(
            *keys,
            "alert_cost",
            "best.threshold",
            zeroifnull("best.n_alerts").alias("n_alerts"),
            _cents_to_amount(col("best.caught")).alias("caught_amt"),
            _cents_to_amount(col("best.saving")).alias("saving"),
            _cents_to_amount(col("usual")).alias("default_saving"),
        )
    )


def losses_before_first_alert(scores_df: DataFrame) -> DataFrame:
    """Compute fraud counts and amounts for each defrauded card, in total and before its first flagged fraud.

    Fraud occurs in bursts and the first alert blocks the card, so the actual loss is the fraud before that alert,
    which per-transaction recall does not capture. Rows with a null card number or event time are excluded.
    """
    fraud_by_time_df = (
        scores_df.filter(
            is_fraud() & col("cc_num").isNotNull() & col(EVENT_TIME).isNotNull()
        )
        .groupBy("cc_num", EVENT_TIME)
        .agg(
            count("*").alias("n_rows"),
            F.sum(_fraud_amount_cents()).alias("stolen"),
            count_if(is_flagged()).alias("alerts"),
        )
    )
    is_before_first_alert = col("alerts_so_far") == 0
    return (
        running_totals(fraud_by_time_df, ["cc_num"], [asc(EVENT_TIME)], ["alerts"])
        .groupBy("cc_num")
        .agg(
            F.sum("n_rows").alias("n_fraud"),
            _cents_to_amount(F.sum("stolen")).alias("fraud_amt"),
            F.min(EVENT_TIME).alias("first_fraud"),
            F.min(when(~is_before_first_alert, col(EVENT_TIME))).alias("first_alert"),
            F.sum(when(is_before_first_alert, col("n_rows")).otherwise(0)).alias(
                "n_unnoticed"
            ),
            _cents_to_amount(F.sum(when(is_before_first_alert, col("stolen")))).alias(
                "unnoticed_amt"
            ),
        )
    )


def _fraud_amount_cents() -> Column:
    """Return the fraud amount in cents, or 0 for non-fraud rows, refunds and non-finite amounts."""
    cents = rint(F.round("amt", 2) * _CENTS_PER_UNIT)
    return when(is_fraud() & is_finite("amt") & (col("amt") > 0), cents).otherwise(0.0)


def _cents_to_amount(cents: Column) -> Column:
    return zeroifnull(cents) / _CENTS_PER_UNIT
