"""Bike-share trip and weather analytics on Spark, from zipped CSV ingestion to dashboard queries."""

__version__ = "0.1.0"
