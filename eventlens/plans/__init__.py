"""Ready jobs: each binds operators to the tables of one data folder.

Every job has the signature ``job(spark, data_dir) -> DataFrame``: it reads
the Parquet tables it needs from ``data_dir``, applies the operators with the
parameters of the standard report, writes any durable output under the
session's shared folder (``spark.checkpoint.dir``) and returns the result.

Modules with a DuckDB statement for a job keep it as a constant named after
what it computes (``DAILY_NEW_USERS_SQL``); the statement reads the same
tables as views named after them and is used to test the job.
"""
