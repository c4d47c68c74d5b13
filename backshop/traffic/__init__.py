"""Gateway log processing: routing, caller identity, authorization, rate limiting and sessionization."""
