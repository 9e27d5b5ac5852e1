"""Readers and writers: CSV folders, GeoJSON feature lines and stored tables."""
