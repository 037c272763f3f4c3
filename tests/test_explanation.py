"""Tests for exported forest rules and alert explanations, checked against a pure-Python tree traversal."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, query_duckdb
from tillwatch.models.features import FULL
from tillwatch.plans import inputs, training
from tillwatch.plans.features_sql import FULL_VECTORS
from tillwatch.plans.live_sql import FEED_VECTORS

N_TREES = 51


def trace_decision_paths(rules, vector):
    """Yield a feature vector's root-to-leaf path through each tree, using only the rules table."""
    feature_values = dict(zip(FULL.slots, vector))
    for tree_no in range(1, N_TREES + 1):
        path = [rules[tree_no, 1]]
        while (node := path[-1])["feature"] is not None:
            value = feature_values[node["feature"]]
            goes_left = (
                value in node["left_values"]
                if node["threshold"] is None
                else value <= node["threshold"]
            )
            path.append(rules[tree_no, 2 * node["node_no"] + (not goes_left)])
        yield path


def load_rules_by_node(spark, data_dir):
    rows = training.forest_rules(spark, data_dir).collect()
    assert all(
        row.left_values is None or row.left_values == sorted(row.left_values)
        for row in rows
    )
    return {
        row[:2]: {**row.asDict(), "left_values": set(row.left_values or ())}
        for row in rows
    }


def test_rules_reproduce_model_scores_and_node_counts(spark, sample_dir, pretrained):
    rules = load_rules_by_node(spark, sample_dir)

    test_rows = query_duckdb(
        f"SELECT * FROM ({FULL_VECTORS}) WHERE side = 'test' AND label IS NOT NULL",
        sample_dir,
    )
    n_rows, n_fraud, scores = Counter(), Counter(), []
    for trans_num, _, label, *vector in test_rows:
        paths = list(trace_decision_paths(rules, vector))
        visited_nodes = [
            (node["tree_no"], node["node_no"]) for path in paths for node in path
        ]
        n_rows.update(visited_nodes)
        n_fraud.update(visited_nodes * int(label))
        scores.append(
            (trans_num, sum(path[-1]["fraud_share"] for path in paths) / N_TREES)
        )
    scored_df = pretrained["forest_full"].score(
        inputs.held_out_rows(spark, sample_dir).filter("is_fraud IN (0, 1)")
    )
    assert_same_rows(scores, scored_df.select("trans_num", "probability").collect())
    assert all(
        (node["n_test"], node["n_test_fraud"]) == (n_rows[key], n_fraud[key])
        for key, node in rules.items()
    )


def test_feature_contributions_match_decision_paths(spark, sample_dir, pretrained):
    rows = training.explain_alerts(spark, sample_dir).collect()

    rules = load_rules_by_node(spark, sample_dir)
    expected = []
    for arrival_no, *vector in query_duckdb(FEED_VECTORS, sample_dir):
        paths, contributions = list(trace_decision_paths(rules, vector)), Counter()
        baseline, probability = (
            sum(path[position]["fraud_share"] for path in paths) / N_TREES
            for position in (0, -1)
        )
        if probability > 0.5:
            for parent, child in (
                edge for path in paths for edge in zip(path, path[1:])
            ):
                contributions[parent["feature"]] += (
                    child["fraud_share"] - parent["fraud_share"]
                )
            expected += [
                (arrival_no, name, probability, baseline, contributions[name] / N_TREES)
                for name in FULL.slots
            ]
            assert baseline + contributions.total() / N_TREES == pytest.approx(
                probability, abs=1e-9
            )
    assert expected
    assert_same_rows(rows, expected)


def test_empty_input_returns_all_rules_and_no_explanations(
    spark, empty_dir, pretrained
):
    rules = load_rules_by_node(spark, empty_dir)

    assert len(rules) == pretrained["forest_full"].classifier.totalNumNodes
    assert {node["n_test"] for node in rules.values()} == {0}
    assert training.explain_alerts(spark, empty_dir).collect() == []
