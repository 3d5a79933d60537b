"""DataFrame transformations used by the preparation, retrieval and evaluation jobs."""
