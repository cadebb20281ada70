"""Data sources: stored tables, the Kafka topic, landing files, source databases and a synthetic data generator."""
