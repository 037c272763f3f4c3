"""Streaming jobs that apply a saved model to a typed feed with ``arrival_no`` and ``batch_no`` columns.

The jobs are stateless, so they can be restarted with a different model. Existing output is not rescored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.functions.scores import prediction
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.alerts import to_alerts
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.sinks import append_rows

_ARRIVAL_COLUMNS = ["arrival_no", "batch_no"]


def build_feed_alert_job(feed_df: DataFrame, model_path: str, table: str) -> StreamJob:
    """Build a job that appends an alert for every row the model flags."""
    return append_rows(
        to_alerts(FraudModel.load(model_path).score(feed_df), keep=_ARRIVAL_COLUMNS),
        table,
    )


def build_feed_score_job(
    feed_df: DataFrame, model_path: str, model_name: str, table: str
) -> StreamJob:
    """Build a job that appends a score, tagged with ``model_name``, for every row with a feature vector."""
    score_cols = [
        lit(model_name).alias("model"),
        "probability",
        prediction().alias("prediction"),
    ]
    return append_rows(
        FraudModel.load(model_path)
        .score(feed_df)
        .select(*_ARRIVAL_COLUMNS, "trans_num", *score_cols),
        table,
    )
