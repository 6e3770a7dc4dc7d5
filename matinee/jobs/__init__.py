"""Batch jobs that move data between pipeline stages. Each is safe to retry after a failure."""
