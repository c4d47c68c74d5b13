"""Session configuration and lineage utilities that affect the query plans of all jobs."""
