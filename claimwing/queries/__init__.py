"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory holds the input tables of `claimwing.sources.schemas` as `<name>.parquet`. Every query starts from
those tables. Queries that write output use the workspace configured by `spark.claimwing.workspace`, falling back to
a new one in the session's shared directory, and log its path. To reuse stored results across runs, use
`claimwing.plans` or `claimwing.streaming`.
"""
