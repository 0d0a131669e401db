"""Dimensional ETL on Spark that builds a validated star schema from raw incident reports and weather readings."""

__version__ = "0.1.0"
