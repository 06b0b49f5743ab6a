"""Runnable jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the input tables as ``<name>.parquet``, and returns its result DataFrame.

Jobs that write (text reports, stores, exports, quarantines) write to a path
the caller gives, or else to a new folder under the session's shared
checkpoint folder.
"""
