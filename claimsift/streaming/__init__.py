"""Structured Streaming jobs: landing and curating arriving claim lines, stream-side rules, alert promotion."""
