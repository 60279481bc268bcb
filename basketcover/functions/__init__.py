"""Column expressions, and the numpy counterparts that run inside tasks."""
