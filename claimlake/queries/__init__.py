"""Ready-to-run queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Models and reports also accept a ``ClaimsDataset`` instead, such as one backed by a lake and its stored fact table.
Queries that write data use a new location in the session's shared directory. The ``sql`` directory holds DuckDB
reference implementations of most queries, which are not designed to scale; the tests compare the two results.
"""
