"""Batch jobs that read a data directory, write tables and return a view of their output.

Tables are written to ``output_dir`` as ``StoredTable``s. If it is omitted, they are written to a
scratch directory under ``spark.checkpoint.dir`` that exists for the lifetime of the application.
All jobs are idempotent and can be safely restarted after an interruption at any point.
"""
