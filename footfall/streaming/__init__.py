"""Structured Streaming jobs: the counting worker, the result consumers and the dashboard feed."""
