"""Structured Streaming jobs. Each keeps its tables and its stream checkpoint under one location."""
