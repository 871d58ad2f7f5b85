"""Predefined jobs, grouped by domain.

A job is a function that takes a SparkSession and a source directory and returns a DataFrame. Jobs that write tables,
reports or models also take an ``output`` directory.
"""
