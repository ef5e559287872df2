"""NumPy kernels that run inside Spark tasks, each on one bounded tile of a larger product."""
