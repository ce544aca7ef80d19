"""Structured Streaming jobs that keep results current as responses and files arrive."""
