"""Data governance: access control and lineage."""
