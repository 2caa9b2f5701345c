"""Structured Streaming jobs and the landing-files stream source."""
