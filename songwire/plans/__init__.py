"""Batch jobs.

Each job is a function that transforms DataFrames into a DataFrame or a stored table. It is paired
with a ``(spark, data_dir)`` entry point that runs it on the tables in a directory.
"""
