"""A layered data warehouse for customer payments, built on DataFrames and Structured Streaming."""

__version__ = "0.1.0"
