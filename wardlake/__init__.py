"""Spark jobs that turn hospital vital-sign feeds into a curated data lake, reports and models."""

__version__ = "0.1.0"
