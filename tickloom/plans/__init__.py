"""Predefined queries. Each takes a SparkSession and the landing zone path and returns a DataFrame.

Queries that wrap a job run it in a scratch directory that exists for the lifetime of the
application. To persist a job's output, call the job directly or use the CLI.
"""
