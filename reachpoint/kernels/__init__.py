"""NumPy kernels that run inside Spark tasks. The calling operators bound the block size."""
