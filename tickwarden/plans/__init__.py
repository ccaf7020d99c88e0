"""Entry points for all jobs and reports: functions that take (spark, data_dir) and return a DataFrame.

The data directory holds the tables in `sources.tables.SCHEMAS`. Plans that write tables or run streams
use a new scratch directory and return their output. The `sql` directory has plain SQL reference
queries for many of the plans, which the tests compare the results against.
"""
