"""Predefined queries with default parameters.

Each takes a SparkSession and `data_dir`, a directory containing the input tables as `<table>.parquet`. Any tables
a query saves are written to a new directory under `spark.checkpoint.dir`. For other parameters, sources or
destinations, call the underlying functions in `rentlens.plans`.
"""
