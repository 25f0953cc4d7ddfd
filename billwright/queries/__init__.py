"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The queries demonstrate the operators and jobs using the sample data settings. Queries that write
tables use a new warehouse under ``spark.checkpoint.dir``. The ``.sql`` file next to each query is
an independent DuckDB reference implementation, and the tests compare the two results.
"""
