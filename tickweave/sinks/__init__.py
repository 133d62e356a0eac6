"""Sinks: text lines in hourly folders, and delivery to an external stream."""
