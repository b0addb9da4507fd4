"""Streaming jobs that update their tables incrementally as new extract files arrive."""
