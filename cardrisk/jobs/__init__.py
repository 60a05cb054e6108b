"""Batch jobs that read a store, apply operators and commit the results."""
