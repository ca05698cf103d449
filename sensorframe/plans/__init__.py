"""Batch jobs, grouped by topic.

Each job is a function that takes DataFrames or storage locations. It has a matching query function that takes
``(spark, data_dir)`` and runs the job on a directory of input tables.
"""
