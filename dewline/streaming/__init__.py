"""Structured Streaming jobs. Each commits every micro-batch to a store exactly once."""
