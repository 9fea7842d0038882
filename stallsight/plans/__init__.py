"""Batch jobs.

Each job takes a Spark session and the input data directory, and returns its result as a DataFrame.
Jobs that write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs with a ``reuse`` parameter read the cleaned products, the vector index
and the listing vectors from that previous ``out_dir`` instead of recomputing them.

Each job module's ``*_sql`` counterpart defines the expected results as plain DuckDB SQL, which the
tests compare against the job output.
"""
