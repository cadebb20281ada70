"""Data quality jobs that profile the data and reconcile row counts and spend across layers."""
