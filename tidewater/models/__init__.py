"""Regression models (Spark MLlib), cross-validation and model reports."""
