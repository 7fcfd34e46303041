"""Optimizer helpers for skewed joins and expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a derived lookup table with one row per join key.

    No broadcast is forced: Spark broadcasts the lookup table only while it is within
    ``spark.sql.autoBroadcastJoinThreshold``. Beyond that, adaptive query execution splits skewed
    partitions across tasks. This requires both sides to come directly from a shuffle, which a table
    just aggregated by the join key would not; the rebalance hint adds that shuffle.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown inlines a column's expression into each filter, once per reference. Filters
    on a generator's output are not pushed down, even if it yields a single row.
    """
    return df.withColumn(name, explode(array(value)))
