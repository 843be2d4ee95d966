"""Composite dataflows: the order, feature and model stages and the daily refresh."""
