"""Run Structured Streaming queries with exactly-once writes to an output directory, using Spark's state store."""
