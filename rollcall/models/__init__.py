"""Deterministic models trained on the registry using Spark aggregations."""
