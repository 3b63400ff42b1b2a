"""Jobs: plans wired to the tables of a warehouse folder, one function per job.

Every job takes ``(spark, folder)``, where ``folder`` holds the shop tables as
``<folder>/<table>.parquet``, and returns a DataFrame.
"""
