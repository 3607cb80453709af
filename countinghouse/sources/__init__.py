"""Data sources and sinks: input tables, persisted results and scratch storage."""
