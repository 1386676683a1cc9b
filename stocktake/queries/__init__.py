"""Built-in reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Most modules have a companion ``*_sql`` module that computes the same results in DuckDB SQL, written
independently of the Spark implementation. The tests compare the two.
"""
