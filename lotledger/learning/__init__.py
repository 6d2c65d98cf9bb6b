"""Spark ML models for imputation, matching and clustering where fixed rules are insufficient."""
