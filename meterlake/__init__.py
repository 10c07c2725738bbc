"""Heating and electricity-meter telemetry for a fleet of buildings, on Apache Spark."""

__version__ = "0.1.0"
