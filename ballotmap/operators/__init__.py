"""Spatial and graph operators built from DataFrame joins, windows and aggregates."""
