"""A Spark warehouse that pairs named storms with the babies who share their names."""

__version__ = "0.1.0"
