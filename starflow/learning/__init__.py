"""Deterministic models that are trained and scored on Spark."""
