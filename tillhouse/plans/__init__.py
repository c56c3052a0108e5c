"""Ready-to-run jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write data use a new directory under the cluster's checkpoint directory. Most also accept an ``output``
directory or a ``database`` for reruns: loads and streams resume, and derived tables are overwritten. Each module has
a matching ``*_sql`` module with DuckDB reference queries; the tests compare their results.
"""
