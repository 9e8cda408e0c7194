"""Sinks: message topics, and tables with idempotent writes for safe replay."""
