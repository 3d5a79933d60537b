"""Matrix kernels that Spark tasks run on one bounded block of rows at a time."""
