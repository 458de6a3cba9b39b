"""Classify issues as bugs or non-bugs from their summaries using Spark."""

__version__ = "0.1.0"
