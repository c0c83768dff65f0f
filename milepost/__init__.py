"""Milepost: road incident analytics on Spark, from uploaded CSV files to reports and a severity model."""

__version__ = "0.1.0"
