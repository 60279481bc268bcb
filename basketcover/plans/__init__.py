"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A plan reads the input tables and calls operators or jobs with fixed parameters. If its result can
be expressed in plain SQL, a constant named after the plan holds a DuckDB reference query for tests.
"""
