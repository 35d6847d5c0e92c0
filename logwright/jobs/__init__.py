"""Batch jobs that modify a store. Each job commits atomically, so it is safe to rerun."""
