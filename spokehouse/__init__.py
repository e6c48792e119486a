"""A bike-share trip and weather warehouse on Apache Spark."""

__version__ = "0.2.0"
