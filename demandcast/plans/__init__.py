"""Predefined jobs. Each takes a SparkSession and the warehouse directory, and returns a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a matching ``*_sql`` module with an independent
reference implementation in DuckDB SQL, and the tests compare the two.
"""
