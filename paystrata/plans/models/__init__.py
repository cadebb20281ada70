"""Machine learning models trained on the silver tables."""
