"""Multi-step jobs: loading, views, map layers, the full run and synthetic input."""
