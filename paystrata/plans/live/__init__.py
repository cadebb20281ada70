"""Streaming jobs that update their results every micro-batch and accept arbitrarily late data."""
