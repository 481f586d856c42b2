"""Batch jobs.

Functions that take ``(spark, data_dir)`` are queries: they read their input tables from that
directory and return a DataFrame. Queries that also write output take an ``output_dir``, which
defaults to a new directory on the cluster's shared storage. All other functions are DataFrame
transformations that are independent of the data source.
"""
