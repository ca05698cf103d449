"""Spark jobs that turn machine sensor feeds into hourly features, alerts and maintenance reports."""

__version__ = "0.1.0"
