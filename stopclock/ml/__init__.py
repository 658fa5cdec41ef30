"""Tabular machine learning with Spark ML: encoding, oversampling, models, metrics, clustering and explainability."""
