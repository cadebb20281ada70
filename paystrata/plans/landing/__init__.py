"""Jobs that audit and compact landing files before ingestion."""
