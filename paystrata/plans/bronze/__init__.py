"""Jobs that ingest landing files into typed bronze tables and handle rescued data."""
