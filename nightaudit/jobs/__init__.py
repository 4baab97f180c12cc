"""Batch jobs that write data. Each is safe to rerun after a failed or successful run."""
