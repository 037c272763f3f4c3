"""Feature engineering, training, scoring and evaluation for fraud models, built on Spark ML."""
