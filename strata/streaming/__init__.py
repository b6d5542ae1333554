"""Structured Streaming versions of the ridership, trip and sentiment jobs."""
