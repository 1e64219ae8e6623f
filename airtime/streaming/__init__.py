"""Structured Streaming import of landing feed files."""
