"""Quarantines, key audits and feed health checks."""
