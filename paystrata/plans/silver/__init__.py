"""Jobs that transform bronze rows into keyed tables and history tables."""
