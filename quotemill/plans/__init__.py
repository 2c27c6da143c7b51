"""Batch jobs.

A job is a function of ``(spark, source)`` that returns a DataFrame. It reads its input tables, applies
DataFrame transformations defined in the same module, and persists any output tables. Jobs
that write take a ``warehouse`` directory; without one they do a trial run in a new directory.

A ``.sql`` file next to a module defines a job's expected result in DuckDB SQL. The tests compare the two.
"""
