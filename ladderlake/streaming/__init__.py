"""Structured Streaming jobs that keep the facts current as landed files arrive."""
