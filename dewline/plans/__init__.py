"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet`` and is never modified. Jobs that write
take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Time-dependent jobs take ``as_of``, which defaults to the current time.
"""
