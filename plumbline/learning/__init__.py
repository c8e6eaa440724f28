"""Checks whose thresholds are learned from historical data rather than configured manually."""
