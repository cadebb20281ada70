"""Checkpointed sinks that process each input row exactly once."""
