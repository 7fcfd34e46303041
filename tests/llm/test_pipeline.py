"""Tests for the corpus pipeline and for all reports on edge-case corpora. The password is fake."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dewline.llm import queries, selection
from dewline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import values

REPORTS = [
    queries.secret_report,
    queries.quality_scores,
    queries.encoded_documents,
    queries.toxicity_scores,
    queries.contamination_report,
    queries.fingerprint_sensitivity,
    queries.language_model_scores,
    queries.language_predictions,
    queries.near_duplicate_groups,
]


@pytest.fixture
def planted(tmp_path):
    """Write a corpus of 40 clean documents plus documents that trigger each filtering stage."""
    benchmark_text = prose(99, 15)
    docs = [(n, prose(n, 2000 if n == 0 else 80), "ka", "web") for n in range(40)]
    docs += [(100, None), (101, ""), (102, "совсем другой язык " * 20)]
    docs += [docs[1], (200, docs[2][1], "ka"), (201, f"{docs[0][1]} kami", None)]
    docs += [
        (300, f"{prose(300)} {benchmark_text}", "ka"),
        (400, f"{prose(400)} passwd=correct-horse", "ka"),
    ]
    return write_corpus(tmp_path, docs, [(0, benchmark_text)])


def test_each_stage_handles_its_target_rows_and_preserves_schema(spark, planted):
    docs_df = with_clashing_columns(queries.read_table(spark, planted, "documents"))
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES,
        [[1, 200, 201, 300, 400], [300, 400], [400], [400]],
        strict=False,
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_df.dtypes
        assert values(docs_df, "doc_id") == sorted([*range(40), *remaining_ids])
    redacted = f"{prose(400)} passwd=[REDACTED]"
    assert values(docs_df, "text", "n_chars", by="doc_id")[-1] == (
        redacted,
        len(redacted),
    )


def test_pipeline_output_decodes_to_cleaned_texts(spark, planted):
    token_ids = values(corpus_pipeline.run(spark, planted), "token_ids", by="doc_id")
    texts = SentencePieceProcessor(model_file=queries.default_piece_model()).decode(
        token_ids
    )
    assert texts[1:] == [
        *(prose(n, 80) for n in range(1, 40)),
        f"{prose(400)} passwd=[REDACTED]",
    ]


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "nulls and repeats"])
def test_every_report_preserves_row_count(spark, tmp_path, subtests, copies):
    docs = [
        (n, text, "ka" if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = [*docs, (None, "no id", "ka"), (1, "another text under a used id")] * copies
    benchmark = [(0, "a"), (None, "id"), (2, None)] * copies
    labels = [(0, 1, None), (1, None, 1), (None, 0, 0), (5, 0, 0), (77, 1, 1)] * copies
    data_dir = write_corpus(tmp_path, docs, benchmark, labels)
    with ThreadPoolExecutor(4) as pool:
        count_future = pool.submit(lambda: corpus_pipeline.run(spark, data_dir).count())
        results = pool.map(lambda report: report(spark, data_dir).toArrow(), REPORTS)
        for report, result in zip(REPORTS, results, strict=True):
            with subtests.test(report.__name__):
                assert len(result) == len(docs)
                rows_with_id = result.filter(result["doc_id"].is_valid())
                assert not any(column.null_count for column in rows_with_id.columns)
        assert bool(count_future.result()) == bool(copies)


def test_select_by_key_falls_back_to_shuffle_join_above_broadcast_limit(
    monkeypatch, set_conf
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = make_documents("a", "b", "c")
    keys_df = docs_df.filter("text != 'b'").select(selection.text_key())
    assert values(selection.select_by_key(docs_df, keys_df, listed=False), "text") == [
        "b"
    ]
    assert values(selection.select_by_key(docs_df, keys_df, listed=True), "text") == [
        "a",
        "c",
    ]
