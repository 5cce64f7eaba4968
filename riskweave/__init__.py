"""Feature engineering, profiling and cross-validated default scoring for lenders, on Spark."""

__version__ = "0.1.0"
