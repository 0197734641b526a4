"""Models trained on staged historical data."""
