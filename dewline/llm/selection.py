"""Document selection: bounded training samples and filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from dewline.llm.batches import sanitize_text
from dewline.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_IDS = 2_000_000


def uniform_hash(column: str) -> Column:
    """Hash the column's value to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 11) / float(1 << 53)


def oversampling_fraction(size: int, total_rows: int) -> float:
    """Return a slightly padded sampling fraction that is very likely to cover ``size`` rows."""
    return (1.2 * size + 100) / max(total_rows, 1)


def hash_sample(df: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``size`` of ``total_rows`` rows, regardless of partitioning.

    Rows are prefiltered by hash, so the final sort handles only slightly more than ``size`` rows.
    """
    candidates = df.filter(uniform_hash(key) < oversampling_fraction(size, total_rows))
    return candidates.orderBy(uniform_hash(key), *df.columns).limit(size)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``size`` labelled documents.

    Null labels and labels with no matching document are skipped. Rows are deduplicated by text and
    by id, keeping the highest label, so that duplicates are not overweighted.
    """
    valid_labels, total_rows = materialize_with_count(
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(hash_sample(valid_labels, "doc_id", size, total_rows))
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .repartition(num_partitions, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )


def text_key() -> Column:
    """Build a composite key of id and text hash to distinguish texts with duplicate or null ids.

    The key is a struct, so equality joins and grouping work even when the id is null.
    """
    return struct("doc_id", xxhash64("text").alias("hash")).alias("text_key")


def select_by_key(docs: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Return the documents whose ``text_key`` is in ``keys``, or the rest if ``listed`` is false.

    Up to ``MAX_BROADCAST_IDS`` keys are broadcast to avoid shuffling the texts. Larger key sets use
    a shuffle join.
    """
    keys_df, count = materialize_with_count(keys.select("text_key.*").distinct())
    if not count:
        return docs.limit(0) if listed else docs
    if count <= MAX_BROADCAST_IDS:
        keys_df = broadcast(keys_df)
    join_cond = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        xxhash64(docs["text"]) == keys_df["hash"]
    )
    return docs.join(keys_df, join_cond, "left_semi" if listed else "left_anti")
