"""Profiling, cleaning, feature engineering, classification and model evaluation on Spark."""

__version__ = "0.1.0"
