"""Batch jobs. Each takes a SparkSession and an input directory and returns its main result.

Jobs that publish tables also take an output directory, which defaults to a scratch directory.
"""
