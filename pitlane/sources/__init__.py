"""Readers and writers: the lap store, the telemetry topic, dimensions and reports."""
