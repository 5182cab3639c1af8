"""Incremental cleaning of the CSV archive as files arrive, with Structured Streaming."""
