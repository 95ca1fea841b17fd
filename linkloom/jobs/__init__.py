"""Batch jobs that each transform input files into one output.

A job takes the SparkSession, its inputs and an output path. An input is either a path or a
DataFrame with the same lines or columns. A job returns a lazy DataFrame over its written output.
"""
