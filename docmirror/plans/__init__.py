"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a flat report.
Jobs that write output also take a ``target`` directory and report on what they wrote. The
transformations defined alongside them operate on DataFrames and can be used independently.
"""
