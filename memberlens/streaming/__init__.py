"""Structured Streaming jobs that keep report measures current as fact files arrive."""
