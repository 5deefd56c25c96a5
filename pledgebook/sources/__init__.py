"""Data sources and sinks: table definitions, input files and the warehouse."""
