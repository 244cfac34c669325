"""Machine learning models for point, transaction and text data."""
