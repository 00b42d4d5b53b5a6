"""End-to-end batch jobs: each reads a data folder, writes to a target and returns a report.

If no ``target`` is given, a job writes to a new folder under ``spark.checkpoint.dir``.
"""
