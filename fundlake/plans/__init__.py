"""Built-in queries. Each takes a SparkSession and a raw input directory and returns a DataFrame.

Queries that write results or state use a new directory under ``spark.checkpoint.dir``; call the
underlying job to choose the paths. Where a query can be expressed in SQL, a DuckDB statement of
the same name in the same package serves as an independent test oracle.
"""
