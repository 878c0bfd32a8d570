"""Structured Streaming jobs over the observation message topic."""
