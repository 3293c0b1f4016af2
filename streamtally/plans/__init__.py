"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries never modify their input. Those that write output do so under ``folder``, and a later call resumes
from the state stored there. The default is a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, the query is followed by reference SQL in DuckDB's dialect.
The SQL is written for clarity rather than for scale, and the tests compare the query's output against it.
"""
