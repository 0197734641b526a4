"""Parsing and transformation logic for both feeds, shared by batch and streaming jobs."""
