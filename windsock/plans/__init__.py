"""Multi-step jobs that load, restate and publish stored tables. All are safe to rerun."""
