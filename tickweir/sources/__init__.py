"""Batch and streaming readers for tables, topics and archives."""
