"""Structured Streaming jobs that update tables as extract files arrive."""
