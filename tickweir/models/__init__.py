"""Thresholds, bands and forecasts fitted on historical data."""
