"""Data sources and sinks: input definitions, published tables and scratch storage."""
