"""DuckDB batch SQL equivalents of the output tables of streams that do not require a trained model."""

from tillwatch.models.features import FULL
from tillwatch.plans.features_sql import HAS_FULL_VECTOR, WITH_INDEX, slot_values_sql
from tillwatch.plans.scorers_sql import CELL_COUNTS, WITH_LOG

FEED_VECTORS = f"{WITH_INDEX} SELECT arrival_no, {slot_values_sql(FULL)} FROM txn_feed AS txn WHERE {HAS_FULL_VECTOR}"

COUNTS_PER_DELIVERY = f"""
    {WITH_INDEX}
    SELECT batch_no, count(*) AS n_rows,
           count(*) FILTER (NOT {HAS_FULL_VECTOR}) AS n_unscorable,
           count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS n_unlabelled,
           count(merchant) FILTER (value IS NULL) AS n_unseen_merchant,
           min(trans_date_trans_time) AS earliest, max(trans_date_trans_time) AS latest
    FROM txn_feed LEFT JOIN indexed ON feature = 'merchant' AND value = merchant
    GROUP BY batch_no
"""

ALERTS_FROM_SCORES = f"""
    {WITH_LOG}
    SELECT score_id, model, trans_num, trans_date_trans_time, "first", "last", merchant, amt, probability
    FROM log WHERE flagged
"""

TOTALS_PER_MODEL = f"""
    {WITH_LOG}
    SELECT model, count(*) AS n_rows, count(*) FILTER (flagged) AS n_alerts, {CELL_COUNTS},
           tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
    FROM log GROUP BY model
"""

ALERTS_PER_DAY = f"""
    {WITH_LOG}
    SELECT model, trans_date_trans_time::date AS txn_date, category, count(*) AS n_scored,
           count(*) FILTER (flagged) AS n_alerts, coalesce(sum(money) FILTER (flagged), 0) AS alert_amt
    FROM log WHERE scored AND trans_date_trans_time IS NOT NULL GROUP BY model, txn_date, category
"""
