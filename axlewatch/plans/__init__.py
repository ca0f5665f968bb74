"""Named queries: each runs a job or report over a whole data directory and returns its result.

All take `(spark, data_dir)` and treat `data_dir` as read-only; see `FleetData` for its tables.
Job output is written to a new path under the session's shared directory and read back from there.
"""
