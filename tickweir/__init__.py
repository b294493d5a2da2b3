"""Ingest, land, score and chart an exchange's trades with Spark."""

__version__ = "0.1.0"
