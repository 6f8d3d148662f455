"""Structured Streaming jobs.

Each job takes its input streams and ``StreamSettings``, resumes from its checkpoint, and processes
batches idempotently. Jobs that own their tables are classes with ``start`` and ``read`` methods.
Each job has a companion function taking ``(spark, data_dir)`` that runs it to completion over the
stored tables, writes to a new work folder and returns the output.
"""
