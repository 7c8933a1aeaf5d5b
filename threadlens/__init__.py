"""Spark analytics for videos on a news topic and their comments."""

__version__ = "0.2.0"
