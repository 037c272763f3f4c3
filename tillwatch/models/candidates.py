"""The three candidate models and their hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tillwatch.models.features import FULL, MAX_BINS, SMALL, FeatureSet


@dataclass(frozen=True)
class Candidate:
    """A model configuration: feature set, estimator and hyperparameters."""

    name: str
    features: FeatureSet
    learner: type[RandomForestClassifier] | type[GBTClassifier]
    parameters: Mapping[str, object]
    # Whether to apply class weights so that fraudulent and genuine transactions have equal total weight.
    balanced: bool = False


_TREE_PARAMS = {"maxDepth": 5, "maxBins": MAX_BINS, "seed": 36}
_FOREST_PARAMS = {
    **_TREE_PARAMS,
    "numTrees": 51,
    "featureSubsetStrategy": "sqrt",
    "impurity": "gini",
    "bootstrap": True,
}
_BOOSTING_PARAMS = {
    **_TREE_PARAMS,
    "maxIter": 30,
    "stepSize": 0.1,
    "lossType": "logistic",
}

FOREST_FULL = Candidate("forest_full", FULL, RandomForestClassifier, _FOREST_PARAMS)
FOREST_SMALL = Candidate("forest_small", SMALL, RandomForestClassifier, _FOREST_PARAMS)
BOOSTED_SMALL = Candidate("boosted_small", SMALL, GBTClassifier, _BOOSTING_PARAMS)

CANDIDATES = (FOREST_FULL, FOREST_SMALL, BOOSTED_SMALL)
