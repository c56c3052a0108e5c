"""Column expressions for strings, numbers, timestamps, JSON documents and user-defined functions."""
