"""Named queries over a data directory containing the hospital's tables.

Each query takes a SparkSession and the directory and returns a DataFrame. A query that runs a job directs
the job's output to a scratch folder and returns that output.
"""
