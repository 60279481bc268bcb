"""Batch jobs that combine operators with argument validation, output writing and run reports."""
