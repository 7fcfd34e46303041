"""Pair each document with the next by id, avoiding a single-partition sort of the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lead, lit, pmod

from dewline.llm.batches import sanitize_text
from dewline.llm.selection import hash_sample

MAX_BLOCKS = 2_000_000

_MIN_ID = -(2**63)


def with_next_text(docs: DataFrame, block_rows: int = 100) -> DataFrame:
    """Return ``(doc_id, text, next_text)``, wrapping around from the last document to the first.

    Null texts become empty strings, null ids sort first, and rows with the same id are ordered by
    text. A sample of at most ``MAX_BLOCKS`` ids range-partitions the corpus into blocks of about
    ``block_rows`` rows or more. Each block also gets a copy of the next block's first row, so texts
    are shuffled only once.
    """
    df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        coalesce(col("doc_id").cast("long"), lit(_MIN_ID)).alias("place"),
    )
    total, min_id = df.agg(count("*"), F.min("place")).first()
    sample = hash_sample(
        df.select("place"), "place", min(total // block_rows, MAX_BLOCKS), total
    )
    bounds = np.unique(np.append(sample.toArrow()["place"].to_numpy(), min_id or 0))
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("number long, opens boolean")
    def assign_block(sort_keys: pa.Array) -> pa.Array:
        block_ids = (
            np.searchsorted(broadcast_bounds.value, sort_keys.to_numpy(), side="right")
            - 1
        )
        is_block_start = broadcast_bounds.value[block_ids] == sort_keys.to_numpy()
        return pa.StructArray.from_arrays(
            [block_ids, is_block_start], ["number", "opens"]
        )

    window = Window.partitionBy("block").orderBy("borrowed", "place", "text")
    return (
        df.withColumn("own", assign_block("place"))
        .selectExpr("*", "explode(sequence(0, int(own.opens))) AS borrowed")
        .withColumn(
            "block", pmod(col("own.number") - col("borrowed"), lit(len(bounds)))
        )
        .withColumn("next_text", lead("text").over(window))
        .filter("borrowed = 0")
        .select("doc_id", "text", "next_text")
    )
