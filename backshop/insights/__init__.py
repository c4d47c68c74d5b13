"""Reports on demand, customers and product availability."""
