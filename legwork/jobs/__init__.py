"""Batch jobs that maintain tables in a directory. Each is safe to rerun after an interruption."""
