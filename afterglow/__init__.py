"""Afterglow: a data warehouse and analytics for Spark application event logs."""

__version__ = "0.1.0"
