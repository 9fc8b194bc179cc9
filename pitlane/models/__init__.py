"""Lap-time and tyre-degradation models built with Spark ML."""
