"""Predictive maintenance on Spark, from telemetry ingestion to remaining useful life prediction."""

__version__ = "0.1.0"
