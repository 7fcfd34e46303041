"""Row-level expressions built only from native Spark SQL functions, with no Python UDFs."""
