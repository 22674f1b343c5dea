"""Retail feeds, price campaigns and order analytics on Apache Spark."""

__version__ = "0.1.0"
