"""Loads and maintains the star schema of a retail loyalty programme on Spark."""

__version__ = "0.1.0"
