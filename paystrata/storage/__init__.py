"""Storage layer: the data lake's folder layout and helpers for atomic Parquet writes."""
