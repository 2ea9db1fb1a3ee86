"""Batch jobs that write the fare data lake tables. Each is safe to rerun after an interruption."""
