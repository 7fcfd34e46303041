"""Predefined reports over a directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each report applies one operator and returns one row per document. Models are trained on a
deterministic split based on the CRC-32 of the id; ``held_out`` flags the evaluation rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from dewline.llm import secret_scan, tokenization
from dewline.llm.batches import configure_for_texts
from dewline.llm.decontamination import find_contamination
from dewline.llm.fingerprints import with_fingerprints
from dewline.llm.language import fit_languages
from dewline.llm.neighbours import with_next_text
from dewline.llm.ppm import fit_ppm
from dewline.llm.quality import fit_quality
from dewline.llm.simhash import group_near_duplicates
from dewline.llm.toxicity import fit_toxicity
from dewline.llm.unigram import fit_unigrams
from dewline.operators.relational import lookup_join
from dewline.parallel import run_concurrently, repartition_if_small

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def default_piece_model() -> str:
    """Return the path to ``PIECE_MODEL``, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets as ``kind:start:end`` spans, with counts and a digest of the pattern matches.

    Each span covers the full match, so an assignment's span starts at the variable name.
    """
    secrets_df = secret_scan.find_secrets(read_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        sortable_spans = transform(
            spans,
            lambda span, n: struct(span.match_start.alias("at"), n, span.alias("span")),
        )
        span_strings = transform(
            sort_array(sortable_spans)["span"],
            lambda span: concat_ws(":", span.kind, span.match_start, span.end),
        )
        return array_join(span_strings, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(filter_spans(secret_scan.RANDOM)).cast("long").alias("n_random"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's probability of being high quality, predicting 1 at 0.3 or above."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _select_predictions(model.score(docs), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's calibrated probability of being toxic, predicting 1 at 0.5 or above."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _select_predictions(model.score(docs), 0.5)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return SentencePiece token ids, with reference-library parity and round-trip checks."""
    docs = read_documents(spark, data_dir)
    encoded_df = tokenization.encode(
        docs, model_path or default_piece_model(), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are covered by benchmark 10-grams, and a digest of matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_expr = "array_join(array_sort(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fingerprint and its similarity to an edited copy and to the next document.

    The edit replaces the last quarter of the text with an equal-length prefix of the next document.
    """
    quarter_len = "length(text) DIV 4"
    edit_expr = f"concat(left(text, length(text) - {quarter_len}), left(next_text, {quarter_len}))"
    texts_df = with_next_text(read_table(spark, data_dir, "documents")).withColumn(
        "edited", expr(edit_expr)
    )
    return with_fingerprints(texts_df, "edited", "next_text").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
        "fingerprint",
        "edited_match.fingerprint AS edited_fingerprint",
        "edited_match.likeness AS near_edited",
        "next_text_match.likeness AS near_next",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a word unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7, fold=2)
    train_df = docs.filter(~held_out)

    def score_baseline() -> DataFrame:
        model = fit_unigrams(train_df)
        scores = model.score(docs).withColumnRenamed("score", "base_score")
        return scores.withColumn("train_tokens", lit(model.tokens).cast("long"))

    unigram_scores, ppm_scores = run_concurrently(
        spark, score_baseline, lambda: fit_ppm(train_df).score(docs)
    )
    deduped_ppm_scores = ppm_scores.drop("doc_id").dropDuplicates(["text_key"])
    return lookup_join(unigram_scores, deduped_ppm_scores, "text_key").select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's predicted language, cosine similarity and low-confidence flag."""
    docs = read_documents(spark, data_dir)
    predictions = fit_languages(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts by SimHash of three-word shingles, linking those within Hamming distance 3."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the holdout fold. Rows with a null id are always held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
