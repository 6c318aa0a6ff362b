"""Predefined jobs and reports. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables use a new warehouse under the cluster's checkpoint directory. To work with a persistent
warehouse, use `firmlink.plans` or the CLI.
"""
