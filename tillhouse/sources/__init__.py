"""Data sources and sinks: landing zones, text files, catalog tables and versioned tables."""
