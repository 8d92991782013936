"""Batch jobs.

Each module defines DataFrame transformations, each followed by the ``(spark, data_dir)`` job
that applies it to the tables in a data directory.
"""
