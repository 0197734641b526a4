"""Spark pipelines for weather and flight feeds: ingestion, staging, a star schema and reporting."""
