"""Batch jobs. Each takes storage paths, publishes its tables atomically and is safe to rerun."""
