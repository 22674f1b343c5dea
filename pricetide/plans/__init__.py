"""Batch jobs and reports for the shop. Each takes input DataFrames and, if it writes, an output location."""
