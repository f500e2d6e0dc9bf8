"""Structured Streaming jobs and the micro-batch rules they follow."""
