"""Readers and writers: stored source tables, CSV extracts, GeoJSON, layers."""
