"""Tests for retraining, champion/challenger evaluation and the model registry."""

from dataclasses import replace

import pytest

from tests.samples import create_df, make_transaction
from tests.support import query_duckdb
from tillwatch.models.candidates import FOREST_SMALL
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.promotion import (
    ModelRegistry,
    run_champion_challenger,
    live_model_path,
)
from tillwatch.plans import training
from tillwatch.plans.features_sql import HAS_FULL_VECTOR, PREPARED_HISTORY
from tillwatch.storage import output_path

_QUICK = {"numTrees": 3, "featureSubsetStrategy": "all"}
QUICK_FOREST = replace(FOREST_SMALL, parameters={**FOREST_SMALL.parameters, **_QUICK})


def create_payments_df(spark, prefix, n_rows, fraud_amounts):
    """Create payments with amounts cycling through 1, 50 and 900, labelling those in ``fraud_amounts`` as fraud."""
    amounts = [1.0, 50.0, 900.0] * (n_rows // 3)
    rows = [
        {"trans_num": f"{prefix}{i}", "amt": amt, "is_fraud": int(amt in fraud_amounts)}
        for i, amt in enumerate(amounts)
    ]
    return create_df(spark, [make_transaction(**row) for row in rows])


def flagged_amounts(model_path, df):
    return {
        row.amt
        for row in FraudModel.load(model_path)
        .score(df)
        .filter("probability > 0.5")
        .collect()
    }


def test_promotes_challenger_that_detects_new_fraud_pattern(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    train_df = create_payments_df(spark, "old", 30, [900])
    new_df = create_payments_df(spark, "new", 300, [1, 900])
    null_key_df = create_df(spark, [make_transaction(trans_num=None, amt=50.0)])
    eval_df = (
        create_payments_df(spark, "later", 9, [1, 900])
        .union(train_df)
        .union(new_df)
        .union(null_key_df)
    )

    current, retrained = run_champion_challenger(
        registry, QUICK_FOREST, train_df.union(null_key_df), new_df, eval_df
    ).collect()

    assert current == ("current", 31, 10, 6, 3, 0, 0.75, False)
    assert retrained == ("retrained", 331, 10, 6, 6, 0, 1.0, True)
    assert flagged_amounts(live_model_path(spark, str(tmp_path)), eval_df) == {1, 900}
    assert flagged_amounts(registry.path_of(registry.promoted()[0]), eval_df) == {900}


@pytest.mark.parametrize("n_later", [9, 0], ids=["equal", "untried"])
def test_champion_stays_live_unless_outperformed(spark, tmp_path, n_later):
    registry = ModelRegistry(spark, str(tmp_path))
    dfs = [
        create_payments_df(spark, prefix, n_rows, [900])
        for prefix, n_rows in {"a": 30, "b": 30, "c": n_later}.items()
    ]

    report_df = run_champion_challenger(registry, QUICK_FOREST, *dfs)

    assert [row.role for row in report_df.collect() if row.is_live] == ["current"]
    assert [version.partition("-")[0] for version in registry.promoted()] == ["current"]
    with pytest.raises(ValueError, match="no version"):
        registry.promote("unknown")


def test_job_retrains_on_first_six_batches_and_evaluates_on_the_rest(spark, sample_dir):
    current, retrained = training.retrain_and_promote(spark, sample_dir).collect()

    valid_filter = f"is_fraud IN (0, 1) AND {HAS_FULL_VECTOR}"
    counts_sql = f"""
        WITH train AS (SELECT * FROM ({PREPARED_HISTORY}) WHERE side = 'train'),
        known AS (SELECT trans_num FROM train UNION SELECT trans_num FROM txn_feed WHERE batch_no <= 6)
        SELECT (SELECT count(*) FROM train WHERE {valid_filter}),
               (SELECT count(*) FROM txn_feed WHERE batch_no <= 6 AND {valid_filter}),
               (SELECT count(*) FROM txn_feed ANTI JOIN known USING (trans_num) WHERE batch_no > 6 AND {valid_filter})
    """
    assert [
        (current.n_fit, retrained.n_fit - current.n_fit, retrained.n_trial)
    ] == query_duckdb(counts_sql, sample_dir)
    assert min(current.roc_auc, retrained.roc_auc) > 0.75
    (live_role,) = (row.role for row in (current, retrained) if row.is_live)
    assert f"/versions/{live_role}-" in live_model_path(
        spark, output_path(spark, sample_dir, "registry")
    )
