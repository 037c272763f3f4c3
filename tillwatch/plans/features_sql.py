"""DuckDB reference queries for the preparation and profiling jobs."""

from collections.abc import Sequence

from tillwatch.models.features import FULL, SMALL, FeatureSet
from tillwatch.schema import TEXT_FEATURES

_AGE = "(year(trans_date_trans_time) - year(dob))"
_DERIVED_FEATURES = {
    "transaction_hour": "hour(trans_date_trans_time)",
    "age_bin": f"CASE WHEN {_AGE} < 0 THEN 0 WHEN {_AGE} < 20 THEN 1 WHEN {_AGE} >= 100 THEN 18 "
    f"ELSE {_AGE} // 5 - 2 END",
    "transaction_minute_bin": "minute(trans_date_trans_time) // 5",
}

HAS_SMALL_VECTOR = (
    "(trans_date_trans_time IS NOT NULL AND dob IS NOT NULL AND isfinite(amt) IS TRUE)"
)
HAS_FULL_VECTOR = f"""(
    {HAS_SMALL_VECTOR}
    AND (isfinite(lat) AND isfinite("long") AND isfinite(merch_lat) AND isfinite(merch_long)) IS TRUE
)"""


def _unpivot_features_sql(table: str, features: Sequence[str], *extra_cols: str) -> str:
    value_exprs = {
        name: f"({_DERIVED_FEATURES.get(name, name)})::varchar AS value"
        for name in features
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {', '.join([expr, *extra_cols])} FROM {table}"
        for name, expr in value_exprs.items()
    )


def slot_values_sql(features: FeatureSet) -> str:
    """Build a feature vector's SELECT list. The query must start with ``WITH_INDEX`` and alias its table ``txn``."""
    columns = []
    for slot in features.slots:
        expr = _DERIVED_FEATURES.get(slot, f'txn."{slot}"')
        if slot.endswith("_index"):
            name = slot.removesuffix("_index")
            expr = f"""least(999, coalesce(
                (SELECT value_index FROM indexed WHERE feature = '{name}' AND value = txn.{name}),
                (SELECT count(*) FROM indexed WHERE feature = '{name}')))"""
        columns.append(f'({expr})::double AS "{slot}"')
    return ", ".join(columns)


PREPARED_HISTORY = f"""
    SELECT if(('0x' || md5(coalesce(trans_num, '') || ':7')[1:8])::bigint % 100 < 70, 'train', 'test') AS side,
           * EXCLUDE (id, street, city_pop, unix_time) REPLACE (substr(merchant, 7, 100) AS merchant),
           hour(trans_date_trans_time)::int AS transaction_hour,
           minute(trans_date_trans_time)::int AS transaction_minute,
           {_AGE}::int AS age
    FROM card_txns
"""

WITH_INDEX = f"""
    WITH prepared AS ({PREPARED_HISTORY}),
    train AS (SELECT * FROM prepared WHERE side = 'train'),
    indexed AS (
        SELECT feature, value, count(*) AS n_rows,
               row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS value_index
        FROM ({_unpivot_features_sql("train", TEXT_FEATURES)}) WHERE value IS NOT NULL GROUP BY feature, value
    )
"""

CLASS_BALANCE = f"""
    SELECT sides.side, count(prepared.side) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
           round_even(1e6 * n_fraud / nullif(n_rows, 0), 0) / 1e4 AS fraud_pct
    FROM (VALUES ('train'), ('test')) AS sides(side)
    LEFT JOIN ({PREPARED_HISTORY}) AS prepared ON prepared.side = sides.side
    GROUP BY sides.side
"""

MERCHANT_PREFIX_AUDIT = """
    SELECT *, cut_name <> safe_name AS damaged, count(*) OVER (PARTITION BY cut_name) AS n_sharing
    FROM (
        SELECT merchant, count(*) AS n_rows, starts_with(merchant, 'fraud_') AS has_prefix,
               substr(merchant, 7, 100) AS cut_name, regexp_replace(merchant, '^fraud_', '') AS safe_name
        FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant
    )
"""

AGE_AND_MINUTE_BINS = f"""
    SELECT trans_num, {_AGE}::int AS age, ({_DERIVED_FEATURES["age_bin"]})::double AS age_bin,
           minute(trans_date_trans_time)::int AS transaction_minute,
           ({_DERIVED_FEATURES["transaction_minute_bin"]})::double AS transaction_minute_bin
    FROM card_txns
"""

VALUES_BY_FREQUENCY = f"{WITH_INDEX} SELECT * FROM indexed"

LABELS_BY_FREQUENCY = """
    SELECT *, label = is_fraud AS keeps_meaning
    FROM (
        SELECT is_fraud, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
               (row_number() OVER (ORDER BY count(*) DESC, is_fraud::varchar) - 1)::double AS label
        FROM card_txns WHERE is_fraud IS NOT NULL GROUP BY is_fraud
    )
"""

BINS_NEEDED_PER_FEATURE = f"""
    {WITH_INDEX}
    SELECT feature, count(value) AS n_values,
           ((SELECT count(*) FROM train) - coalesce(sum(n_rows), 0))::bigint AS n_null,
           n_values + 1 AS bins_needed, bins_needed <= 1000 AS fits,
           coalesce(sum(n_rows) FILTER (value_index >= 999), 0)::bigint AS n_overflow_rows
    FROM (SELECT unnest({list(TEXT_FEATURES)}) AS feature) LEFT JOIN indexed USING (feature)
    GROUP BY feature
"""

FRAUD_RATE_PER_VALUE = f"""
    {WITH_INDEX}
    SELECT feature, value, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
           n_fraud / n_rows AS fraud_rate,
           fraud_rate / (SELECT nullif(count(*) FILTER (is_fraud = 1), 0) / count(*) FROM train) AS lift
    FROM ({_unpivot_features_sql("train", [*TEXT_FEATURES, *_DERIVED_FEATURES], "is_fraud")})
    GROUP BY feature, value
"""

SHIFT_PER_FEATURE = f"""
    {WITH_INDEX},
    both_tables AS (SELECT false AS in_feed, * FROM train UNION ALL BY NAME SELECT true AS in_feed, * FROM txn_feed),
    shares AS (
        SELECT feature, value,
               count(*) FILTER (NOT in_feed) / (SELECT nullif(count(*), 0) FROM train) AS train_share,
               count(*) FILTER (in_feed) / (SELECT nullif(count(*), 0) FROM txn_feed) AS feed_share
        FROM ({_unpivot_features_sql("both_tables", [*TEXT_FEATURES, *_DERIVED_FEATURES], "in_feed")}) GROUP BY feature, value
    )
    SELECT feature, sum(gap) OVER (PARTITION BY feature) / 2 AS distance, value AS top_value, train_share, feed_share
    FROM (SELECT *, abs(feed_share - train_share) AS gap FROM shares) WHERE gap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gap DESC, value NULLS FIRST) = 1
"""

_VECTOR_BASE_COLUMNS = (
    "trans_num, side, if(is_fraud IN (0, 1), is_fraud, NULL)::double AS label"
)
FULL_VECTORS = f"""
    {WITH_INDEX} SELECT {_VECTOR_BASE_COLUMNS}, {slot_values_sql(FULL)} FROM prepared AS txn WHERE {HAS_FULL_VECTOR}
"""
SMALL_VECTORS = f"""
    {WITH_INDEX} SELECT {_VECTOR_BASE_COLUMNS}, {slot_values_sql(SMALL)} FROM prepared AS txn WHERE {HAS_SMALL_VECTOR}
"""

UNSEEN_FEED_VALUES = f"""
    {WITH_INDEX}
    SELECT feature, value, count(*) AS n_rows, count(DISTINCT cc_num) AS n_cards, min(batch_no) AS first_batch
    FROM ({_unpivot_features_sql("txn_feed", TEXT_FEATURES, "cc_num", "batch_no")}) ANTI JOIN indexed USING (feature, value)
    WHERE value IS NOT NULL GROUP BY feature, value
"""

UNSCORABLE_FEED_ROWS = f"""
    SELECT arrival_no, batch_no, trans_num,
           concat_ws(',', if(trans_date_trans_time IS NULL, 'trans_date_trans_time', NULL),
                     if(dob IS NULL, 'dob', NULL), if(isfinite(amt), NULL, 'amt'),
                     if(isfinite(lat), NULL, 'lat'), if(isfinite("long"), NULL, 'long'),
                     if(isfinite(merch_lat), NULL, 'merch_lat'),
                     if(isfinite(merch_long), NULL, 'merch_long')) AS missing,
           NOT {HAS_SMALL_VECTOR} AS blocks_small
    FROM txn_feed WHERE NOT {HAS_FULL_VECTOR}
"""
