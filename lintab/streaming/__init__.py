"""Structured Streaming jobs that keep the matrix and vector stores current."""
