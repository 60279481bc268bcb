"""Parquet sinks with idempotent writes that are safe to retry after a job restart."""
