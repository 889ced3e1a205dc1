"""Prebuilt jobs that combine sources, operators, models and sinks.

Every job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
write output also take ``out_dir``. Pass the same directory on every run to keep its tables up to
date; if it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module defines the expected results of the jobs in ``<name>`` as plain DuckDB
SQL. The tests compare each job's output with its reference query.
"""
