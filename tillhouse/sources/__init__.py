"""Data sources and sinks: landing folders, input tables and the warehouse."""
