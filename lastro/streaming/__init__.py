"""Structured Streaming jobs.

Each job reads a live or replayed feed and stores its tables and checkpoint in caller-supplied
directories, so rerunning it with the same directories resumes it. Entry points with the signature
``(spark, data_dir)`` run the jobs on a replay of the tables in ``data_dir``.
"""
