"""Retail data engineering, analytics and modelling on stock Apache Spark and plain Parquet."""

__version__ = "0.1.0"
