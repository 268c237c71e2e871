"""Structured Streaming versions of the bundle load and event validation."""
