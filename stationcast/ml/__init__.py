"""Forecaster pipelines, node tables and importances, and grid search on Spark ML."""
