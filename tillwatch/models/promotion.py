"""Model versioning and champion/challenger promotion."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.transactions import is_labelled
from tillwatch.models.candidates import Candidate
from tillwatch.models.evaluation import evaluate_model
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import TrainingSet, compute_training_stats
from tillwatch.operators.reshape import union_by_name
from tillwatch.schema import CLEAN_FIELDS
from tillwatch.session import map_concurrently, create_small_dataframe
from tillwatch.storage import (
    exists,
    list_names,
    make_marker,
    temporary_folder,
    write_table,
)

_EVALUATION_FIELDS = {
    "role": "string",
    **dict.fromkeys(["n_fit", "n_trial", "n_fraud", "tp", "fp"], "bigint"),
    "roc_auc": "double",
    "is_live": "boolean",
}


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry with saved models under ``versions`` and a log of live versions under ``promotions``.

    The registry is append-only. Each promotion creates one empty marker file, so a scoring job sees either the old
    model or the new one. To roll back, promote an earlier version.
    """

    spark: SparkSession
    folder: str

    def add(self, model: FraudModel, prefix: str) -> str:
        """Save a model as a new version and return the version name."""
        version = f"{prefix}-{uuid.uuid4().hex[:12]}"
        model.save(self.path_of(version))
        return version

    def promote(self, version: str) -> None:
        """Mark a version as live."""
        if not exists(self.spark, self.path_of(version)):
            raise ValueError(f"{self.folder} has no version {version}.")
        make_marker(
            self.spark, f"{self.folder}/promotions/{len(self.promoted()):09d}-{version}"
        )

    def promoted(self) -> list[str]:
        """List the promoted versions in order, ending with the current live version."""
        log_dir = f"{self.folder}/promotions"
        return (
            [name.partition("-")[2] for name in list_names(self.spark, log_dir)]
            if exists(self.spark, log_dir)
            else []
        )

    def path_of(self, version: str) -> str:
        """Return the path of a version, for use with ``FraudModel.load``."""
        return f"{self.folder}/versions/{version}"


def live_model_path(spark: SparkSession, path: str) -> str:
    """Return the live version's path if ``path`` is a registry that has one, otherwise ``path`` itself."""
    registry = ModelRegistry(spark, path)
    promoted_versions = registry.promoted()
    return registry.path_of(promoted_versions[-1]) if promoted_versions else path


def run_champion_challenger(
    registry: ModelRegistry,
    candidate: Candidate,
    train_df: DataFrame,
    new_train_df: DataFrame,
    holdout_df: DataFrame,
) -> DataFrame:
    """Compare a ``current`` model fitted on ``train_df`` with a ``retrained`` one that also uses ``new_train_df``.

    Both are evaluated on ``holdout_df``, excluding transactions in either training set. Both are registered, with the
    current model set live. The retrained model is promoted only if its ROC AUC is strictly higher.
    Returns one row per model.
    """
    spark = registry.spark
    combined_df = union_by_name(
        df.select(*CLEAN_FIELDS) for df in (train_df, new_train_df)
    )
    train_by_role = {"current": train_df, "retrained": combined_df}
    with temporary_folder(spark, "trial") as temp_dir:
        valid_df = holdout_df.filter(is_labelled() & candidate.features.is_scorable())
        eval_df = write_table(
            _exclude_known_transactions(valid_df, combined_df), f"{temp_dir}/rows"
        )

        def fit_evaluate_and_register(role: str) -> tuple[str, tuple]:
            (stats,) = compute_training_stats(train_by_role[role], [candidate.features])
            model = TrainingSet.build(train_by_role[role], stats).fit(candidate)
            metrics = evaluate_model(model, eval_df)
            report_values = (
                stats.n_rows,
                metrics.n_rows,
                metrics.n_fraud,
                metrics.tp,
                metrics.fp,
                metrics.roc_auc,
            )
            return registry.add(model, role), (role, *report_values)

        (champion_version, champion_row), (challenger_version, challenger_row) = (
            map_concurrently(spark, fit_evaluate_and_register, train_by_role)
        )
    registry.promote(champion_version)
    is_better = challenger_row[-1] is not None and challenger_row[-1] > champion_row[-1]
    if is_better:
        registry.promote(challenger_version)
    return create_small_dataframe(
        spark,
        [(*champion_row, not is_better), (*challenger_row, is_better)],
        _EVALUATION_FIELDS,
    )


def _exclude_known_transactions(df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Drop rows whose ``trans_num`` is in ``known_df``. Null-key rows are kept and bypass the join to avoid skew."""
    has_join_key = col("trans_num").isNotNull()
    unseen_df = df.filter(has_join_key).join(
        known_df.select("trans_num").distinct(), "trans_num", "left_anti"
    )
    return unseen_df.unionByName(df.filter(~has_join_key))
