"""Structured Streaming ingestion of order lines and the aggregates kept from it."""
