"""Kernels that run within a task on a single bounded batch, tile or shard. Spark handles the partitioning."""
