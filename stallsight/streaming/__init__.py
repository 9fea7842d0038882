"""Structured Streaming jobs.

Each job processes all available data in its input table and returns its stored result.
Rerunning with the same ``out_dir`` resumes from the checkpoint; setting ``interval`` keeps the job running.
The ``*_sql`` module defines the expected final results in plain DuckDB SQL, which the tests use as a reference.
"""
