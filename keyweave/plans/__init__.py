"""Named queries that run the operators and jobs on a vehicle fleet dataset.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
output use a new scratch folder and return the data read back from it. Each ``*_sql`` module holds
the DuckDB reference SQL that the tests compare the corresponding query module against.
"""
