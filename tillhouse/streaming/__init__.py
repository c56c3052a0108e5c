"""Restartable Structured Streaming flows, each of which keeps one target table up to date."""
