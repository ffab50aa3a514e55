"""Batch jobs.

Each module contains DataFrame transformations, which hold the logic, and queries: functions of
(spark, source_dir) that apply those transformations to the exports in a directory.
"""
