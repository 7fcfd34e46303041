"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from dewline.llm import decontamination, language, secret_scan, simhash, tokenization
from dewline.llm.batches import configure_for_texts
from dewline.llm.queries import default_piece_model, read_table
from dewline.parallel import repartition_if_small
from dewline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Documents with a null ``lang`` are excluded from training but are still classified.
    """
    configure_for_texts(spark)
    input_df = docs.select("text", struct("*").alias("document"))
    return (
        language.fit_languages(docs)
        .identify(input_df)
        .filter("NOT rejected")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per SimHash group."""
    configure_for_texts(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a whole benchmark item or ten consecutive words of one.

    Documents with null text are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null text stays null."""
    configure_for_texts(spark)
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``(doc_id, n_tokens, token_ids)``.

    Null or empty text produces no token ids.
    """
    configure_for_texts(spark)
    encoded = tokenization.encode(docs, default_piece_model())
    return encoded.select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return docs
