"""Batch jobs. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

Jobs that write tables also take ``out_dir`` and are safe to rerun with the same directory.
"""
