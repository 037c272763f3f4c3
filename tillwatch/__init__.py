"""Card-fraud detection on Spark: load transactions, train and evaluate models, raise live alerts."""
