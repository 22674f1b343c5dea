"""Data sources and sinks: input tables, the warehouse, files and topics."""
