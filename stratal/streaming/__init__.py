"""Structured Streaming jobs that keep layer tables current as files arrive."""
