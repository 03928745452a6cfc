"""Spark jobs that transform decentralised-exchange swap logs into a flagged trade table and reports."""

__version__ = "0.1.0"
