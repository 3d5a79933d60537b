"""The NumPy arithmetic that a task runs on one bounded block of texts."""
