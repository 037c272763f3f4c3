"""DuckDB reference queries that define the expected output of the score log reports."""

WITH_LOG = """
    WITH log AS (
        SELECT *,
               isfinite(probability) IS TRUE AS scored,
               scored AND probability > 0.5 AS flagged,
               if(is_fraud IN (0, 1), is_fraud, NULL)::double AS label,
               if(isfinite(amt), amt, 0) AS money,
               CASE WHEN NOT scored OR label IS NULL THEN 'unrated'
                    WHEN flagged THEN if(label = 1, 'tp', 'fp')
                    ELSE if(label = 1, 'fn', 'tn') END AS cell
        FROM score_log
    ),
    rated AS (SELECT * FROM log WHERE cell <> 'unrated')
"""

CELL_COUNTS = ", ".join(
    f"count(*) FILTER (cell = '{cell}') AS {cell}" for cell in ("tp", "fp", "tn", "fn")
)

_WITH_POINTS = f"""
    {WITH_LOG},
    counted AS (
        SELECT model, probability AS threshold,
               (sum(sum(label)) OVER above)::bigint AS tp,
               (sum(sum(1 - label)) OVER above)::bigint AS fp,
               (sum(sum(label)) OVER (PARTITION BY model))::bigint AS frauds,
               (sum(sum(1 - label)) OVER (PARTITION BY model))::bigint AS genuine
        FROM rated GROUP BY model, probability WINDOW above AS (PARTITION BY model ORDER BY probability DESC)
    ),
    points AS (
        SELECT *, frauds - tp AS fn, tp / (tp + fp) AS "precision", tp / nullif(frauds, 0) AS recall,
               fp / nullif(genuine, 0) AS false_positive_rate, 2 * tp / (tp + fp + frauds) AS f1
        FROM counted
    )
"""

# ROC AUC via the Mann-Whitney U statistic, using the mid-ranks of the fraud rows.
_ROC_AUC = """
    (sum(mid_rank) FILTER (label = 1) - n_fraud * (n_fraud + 1) / 2)
    / nullif(n_fraud * count(*) FILTER (label = 0), 0)
"""


def _with_mid_ranks(partition_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS mid_rank
        FROM rated
    )"""


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"round_even(1e5 * ({numerator}) / nullif({denominator}, 0), 0) / 1e5"


CONFUSION_CELLS = f"""
    {WITH_LOG}
    SELECT model, cell, count(score_id) AS n_rows, coalesce(sum(money), 0) AS total_amt
    FROM (SELECT model, unnest(['tp', 'fp', 'tn', 'fn', 'unrated']) AS cell FROM (SELECT DISTINCT model FROM log))
    LEFT JOIN log USING (model, cell) GROUP BY model, cell
"""

CONFUSION_RATIOS = f"""
    {WITH_LOG}
    SELECT *,
           {_rounded_ratio_sql("tp + tn", "n_rows")} AS accuracy,
           {_rounded_ratio_sql("tp", "tp + fp")} AS "precision",
           {_rounded_ratio_sql("tp", "tp + fn")} AS recall,
           {_rounded_ratio_sql("tn", "tn + fp")} AS specificity,
           {_rounded_ratio_sql("fn", "tp + fn")} AS false_negative_rate,
           {_rounded_ratio_sql("fp", "tn + fp")} AS false_positive_rate,
           {_rounded_ratio_sql("tp", "tp + (fp + fn) / 2")} AS f1
    FROM (SELECT model, count(*) AS n_rows, {CELL_COUNTS} FROM log GROUP BY model)
"""

CONFUSION_PER_SEGMENT = f"""
    {WITH_LOG}
    SELECT model, dimension, segment, {CELL_COUNTS}, tp / nullif(tp + fp, 0) AS "precision",
           tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate
    FROM (
        SELECT model, cell, 'category' AS dimension, category AS segment FROM rated
        UNION ALL SELECT model, cell, 'hour', hour(trans_date_trans_time)::varchar FROM rated
    )
    GROUP BY model, dimension, segment
"""

ROC_AUC_PER_MODEL = f"""
    {WITH_LOG}
    SELECT model, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_genuine,
           {_ROC_AUC} AS roc_auc
    FROM (SELECT DISTINCT model FROM log) LEFT JOIN {_with_mid_ranks("model")} USING (model) GROUP BY model
"""

ROC_AUC_INTERVALS = f"""
    {WITH_LOG},
    placed AS (
        SELECT model, label,
               mid_rank - rank() OVER (PARTITION BY model, label ORDER BY probability)
                   - (count(*) OVER (PARTITION BY model, label, probability) - 1) / 2 AS others_below,
               count(*) OVER (PARTITION BY model) - count(*) OVER (PARTITION BY model, label) AS others
        FROM {_with_mid_ranks("model")}
    ),
    areas AS (
        SELECT model, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_genuine,
               avg(others_below / nullif(others, 0)) FILTER (label = 1) AS roc_auc,
               sqrt(var_samp(others_below / nullif(others, 0)) FILTER (label = 1) / n_fraud
                    + var_samp(others_below / nullif(others, 0)) FILTER (label = 0) / n_genuine) AS standard_error
        FROM (SELECT DISTINCT model FROM log) LEFT JOIN placed USING (model) GROUP BY model
    )
    SELECT *, if(standard_error IS NULL, NULL, greatest(0, roc_auc - 1.96 * standard_error)) AS low,
           if(standard_error IS NULL, NULL, least(1, roc_auc + 1.96 * standard_error)) AS high
    FROM areas
"""

PR_AUC_PER_MODEL = f"""
    {_WITH_POINTS},
    strips AS (
        SELECT *, (recall - lag(recall, 1, 0) OVER downward)
                  * ("precision" + lag("precision", 1, "precision") OVER downward) / 2 AS area
        FROM points WINDOW downward AS (PARTITION BY model ORDER BY threshold DESC)
    )
    SELECT model, coalesce(max(frauds + genuine), 0) AS n_rated, coalesce(max(frauds), 0) AS n_fraud,
           sum(area) AS pr_auc
    FROM (SELECT DISTINCT model FROM log) LEFT JOIN strips USING (model) GROUP BY model
"""

CURVE_POINTS = f"""
    {_WITH_POINTS} SELECT model, threshold, tp, fp, "precision", recall, false_positive_rate FROM points
"""

BEST_F1_THRESHOLDS = f"""
    {_WITH_POINTS},
    best AS (
        SELECT model, threshold, tp, fp, fn, f1 FROM points WHERE frauds > 0
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1
    ),
    usual AS (SELECT model, {CELL_COUNTS} FROM log GROUP BY model)
    SELECT best.*, usual.tp / (usual.tp + (usual.fp + usual.fn) / 2) AS default_f1
    FROM best JOIN usual USING (model)
"""

THRESHOLDS_PER_BUDGET = f"""
    {_WITH_POINTS},
    choices AS (
        SELECT model, threshold, tp, fp, fn, genuine FROM points WHERE tp > 0
        UNION SELECT model, NULL, 0, 0, frauds, genuine FROM points
    )
    SELECT model, per_mille, threshold, tp, fp, fn, tp / nullif(tp + fp, 0) AS "precision",
           tp / nullif(tp + fn, 0) AS recall
    FROM (SELECT *, unnest([1, 5, 10, 50]) AS per_mille FROM choices) WHERE 1000 * fp <= per_mille * genuine
    QUALIFY row_number() OVER (PARTITION BY model, per_mille ORDER BY tp DESC, threshold DESC) = 1
"""

THRESHOLDS_PER_ALERT_COST = f"""
    {WITH_LOG},
    choices AS (
        SELECT model, probability AS threshold, count(*) OVER above AS n_alerts,
               coalesce(sum(round(money * 100)) FILTER (label = 1 AND money > 0) OVER above, 0) AS caught
        FROM rated WINDOW above AS (PARTITION BY model ORDER BY probability DESC)
        UNION SELECT model, NULL, 0, 0 FROM rated
    ),
    priced AS (
        SELECT *, caught - 100 * alert_cost * n_alerts AS gain
        FROM (SELECT *, unnest([5, 25, 100]) AS alert_cost FROM choices)
    )
    SELECT model, alert_cost, threshold, n_alerts, caught / 100 AS caught_amt, gain / 100 AS saving,
           coalesce(arg_min(gain, threshold) FILTER (threshold > 0.5) OVER rivals, 0) / 100 AS default_saving
    FROM priced WINDOW rivals AS (PARTITION BY model, alert_cost)
    QUALIFY row_number() OVER (rivals ORDER BY gain DESC, threshold DESC NULLS FIRST) = 1
"""

CALIBRATION_BANDS = f"""
    {WITH_LOG}
    SELECT model, least(9, greatest(0, floor(probability * 10)))::int AS band, count(*) AS n_rows,
           count(*) FILTER (label = 1) AS n_fraud, avg(probability) AS mean_probability,
           n_fraud / n_rows AS fraud_rate, avg((probability - label) ^ 2) AS brier
    FROM rated GROUP BY model, band
"""

QUALITY_PER_MONTH = f"""
    {WITH_LOG}
    SELECT model, date_trunc('month', trans_date_trans_time)::date AS month_start, count(*) AS n_rows,
           count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (flagged) AS n_flagged,
           count(*) FILTER (cell = 'tp') / nullif(n_flagged, 0) AS "precision",
           count(*) FILTER (cell = 'tp') / nullif(n_fraud, 0) AS recall,
           {_ROC_AUC} AS roc_auc
    FROM {_with_mid_ranks("model, date_trunc('month', trans_date_trans_time)")}
    WHERE trans_date_trans_time IS NOT NULL GROUP BY model, month_start
"""

AGREEMENT_PER_PAIR = f"""
    {WITH_LOG},
    final AS (
        SELECT * FROM log WHERE scored AND trans_num IS NOT NULL
        QUALIFY score_id = max(score_id) OVER (PARTITION BY model, trans_num)
    )
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
           count(*) FILTER (a.flagged AND b.flagged) AS n_both,
           count(*) FILTER (a.flagged AND NOT b.flagged) AS n_only_a,
           count(*) FILTER (b.flagged AND NOT a.flagged) AS n_only_b,
           count(*) FILTER (NOT a.flagged AND NOT b.flagged) AS n_neither,
           avg(abs(a.probability - b.probability)) AS mean_gap
    FROM final AS a JOIN final AS b ON a.trans_num = b.trans_num AND a.model < b.model
    GROUP BY a.model, b.model
"""

FLAGGED_SCORES = f"""
    {WITH_LOG} SELECT score_id, model, trans_num, merchant, amt, label, probability FROM log WHERE flagged
"""

EARLIEST_SAMPLES = f"""
    {WITH_LOG}
    SELECT kind, score_id, model, trans_num, merchant, amt, label, probability, flagged::int AS prediction
    FROM (SELECT 'scored' AS kind, * FROM log WHERE scored UNION ALL SELECT 'flagged', * FROM log WHERE flagged)
    QUALIFY row_number() OVER (PARTITION BY kind, model ORDER BY score_id) <= 10
"""

LATEST_ALERTS_PER_MODEL = f"""
    {WITH_LOG}
    SELECT model,
           row_number() OVER (
               PARTITION BY model ORDER BY trans_date_trans_time DESC NULLS LAST, score_id
           )::int AS "position",
           score_id, trans_num, trans_date_trans_time, "first", "last", merchant, amt, probability,
           count(*) OVER (PARTITION BY model) AS n_alerts
    FROM log WHERE flagged QUALIFY "position" <= 20
"""

TOP_ALERT_MERCHANTS = f"""
    {WITH_LOG},
    merchants AS (
        SELECT model, merchant, count(*) AS n_scored, count(*) FILTER (flagged) AS n_alerts,
               count(*) FILTER (cell = 'tp') AS n_confirmed, sum(money) FILTER (flagged) AS alert_amt
        FROM log WHERE scored AND merchant IS NOT NULL GROUP BY model, merchant HAVING n_alerts > 0
    )
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY n_alerts DESC, merchant)::int AS "position",
           * EXCLUDE (model)
    FROM merchants QUALIFY "position" <= 20
"""
