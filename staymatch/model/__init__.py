"""The two-tower model: architecture, weight tables, and training and evaluation jobs."""
