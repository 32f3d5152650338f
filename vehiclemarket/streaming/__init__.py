"""Continuous import of sale dumps with Structured Streaming."""
