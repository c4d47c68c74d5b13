"""Product catalog, image management and search."""
