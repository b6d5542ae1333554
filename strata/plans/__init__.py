"""Jobs over a folder of Parquet tables: each reads its tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the standard report settings.  Where a job's result can be stated in SQL,
the module holds that SQL as a constant, used by the tests as an independent
statement of what the job returns.
"""
