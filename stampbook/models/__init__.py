"""Prediction and clustering models for the feeds, trained and applied on Spark."""
