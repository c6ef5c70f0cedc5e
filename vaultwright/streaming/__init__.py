"""Structured Streaming jobs that apply every micro-batch to a vault exactly once."""
