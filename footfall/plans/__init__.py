"""Batch jobs that read and write data lake tables. Each takes its paths as arguments and raises on failure."""
