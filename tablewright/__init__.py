"""Spark jobs for data cleaning, constraint validation and salary analytics on business tables."""

__version__ = "0.1.0"
