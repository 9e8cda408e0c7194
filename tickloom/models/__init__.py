"""Spark ML models trained on full tick and bar tables."""
