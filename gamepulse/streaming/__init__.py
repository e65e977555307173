"""Structured Streaming jobs: minute reports and the stateful validation stream."""
