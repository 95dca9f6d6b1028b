"""Structured Streaming jobs of the popularity pipeline."""
