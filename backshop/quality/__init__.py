"""Data quality checks for incoming commands, topic records and stored tables."""
