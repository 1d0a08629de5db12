"""Jobs of the warehouse: loads, wide table, history, reports and checks.

Each module holds pure functions from DataFrames to a DataFrame, plus a job
function ``<name>_job(spark, source_dir)`` that reads the feeds from a folder
of Parquet tables, runs the work (writing tables where the job writes), and
returns the result as a DataFrame.
"""
