"""Batch jobs.

Each module defines DataFrame transformations, followed by entry points that take
`(spark, data_dir)` and apply them to a dataset directory.
"""
