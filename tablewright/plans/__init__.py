"""Batch jobs and reports that apply operators to the catalog tables.

Each public job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory in the cluster's shared storage.
Each ``*_sql`` module holds the DuckDB reference queries that tests compare those jobs against.
"""
