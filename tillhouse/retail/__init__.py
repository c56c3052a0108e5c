"""Pipelines for the juice-bar chain's sales, store, product and weather data, from landing files to gold tables."""
