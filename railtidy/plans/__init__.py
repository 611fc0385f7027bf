"""Batch jobs that apply the operators to the rail report columns.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under the shared checkpoint
directory. Each ``*_sql`` module holds the equivalent DuckDB SQL for its job module, used by the
tests to compute expected results.
"""
