"""DataFrame-to-DataFrame operations: validation, summaries, layers, profiling and spatial joins."""
