"""Tests for language identification on the sample corpus and synthetic languages."""

import numpy as np
import pytest

from dewline.llm import language, queries
from dewline.llm.language import count_ngrams, fit_languages
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import make_df, collect_records, values


def make_training_data(names: dict[str, str | None]):
    """Build 40 documents per synthetic language, labelled according to ``names``."""
    styles = [style for style in names for _ in range(40)]
    return make_df(
        DOCUMENTS, [(n, prose(n, 60, s), names[s]) for n, s in enumerate(styles)]
    )


def test_predicts_held_out_languages_and_accepts_high_quality_texts(spark, large_data):
    predictions = collect_records(
        queries.language_predictions(spark, large_data), "doc_id"
    )
    pairs = zip(predictions, read_table_rows(large_data, "documents"), strict=True)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.99
    high_quality_ids = [
        row["doc_id"] for row in read_table_rows(large_data, "labels") if row["quality"]
    ]
    assert not any(predictions[doc_id]["rejected"] for doc_id in high_quality_ids)
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_held_out_rows_do_not_leak_into_training(spark, small_data, tmp_path):
    baseline = collect_records(
        queries.language_predictions(spark, small_data), "doc_id"
    )
    docs = [
        (doc["doc_id"], doc["text"], "xx" if row["held_out"] else doc["lang"])
        for row, doc in zip(
            baseline, read_table_rows(small_data, "documents"), strict=True
        )
    ]
    predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, docs[::-1])
    )
    assert collect_records(predictions_df, "doc_id") == baseline


def test_rejects_unknown_languages_and_accepts_known_ones_at_any_length():
    model = fit_languages(
        with_clashing_columns(make_training_data({"ka": "ka", "br": "br", "ès": None}))
    )
    known = [
        prose(500, size, lang) for size in (2, 30, 200_000) for lang in ("ka", "br")
    ]
    unknown = [prose(500, 60, "ès"), "это совсем другой язык " * 9]
    predictions_df = model.identify(
        with_clashing_columns(make_documents(*known, *unknown))
    )
    assert values(predictions_df, "lang_pred", by="doc_id")[:6] == ["ka", "br"] * 3
    assert values(predictions_df, "rejected", by="doc_id") == [False] * 6 + [True] * 2


def test_multiple_centroids_improve_scores_for_spelling_variants():
    train_df = make_training_data({"ka": "both", "ès": "both", "br": "br"})
    eval_df = make_documents(*(prose(500, 60, style) for style in ("ka", "ès")))
    single_centroid_scores, multi_centroid_scores = (
        values(
            fit_languages(train_df, centroids_per_language=k).identify(eval_df), "score"
        )
        for k in (1, 4)
    )
    assert min(multi_centroid_scores) > max(single_centroid_scores) + 0.1


def test_texts_without_letters_are_undetermined():
    model = fit_languages(
        make_training_data({name: name for name in SYLLABLES}), sample_per_language=5
    )
    predictions = values(
        model.identify(make_documents(*EDGE_CASE_TEXTS)),
        "lang_pred",
        "score",
        "rejected",
        by="doc_id",
    )
    assert predictions[:5] == [("und", 0, True)] * 5
    assert {lang for lang, _, _ in predictions[5:]} <= set(SYLLABLES)


def test_ties_break_alphabetically_and_empty_model_accepts_text_with_letters():
    tied_df = make_df(
        DOCUMENTS,
        [(0, "same", "b"), (0, "same", "b"), (None, "same", "a"), (2, "7", "c")],
    )
    assert values(
        fit_languages(tied_df).identify(make_documents("same")), "lang_pred"
    ) == ["a"]
    predictions_df = fit_languages(make_documents("no language given")).identify(
        make_documents("words", None)
    )
    assert values(predictions_df, "lang_pred", "rejected", by="doc_id") == [
        ("und", False),
        ("und", True),
    ]


def test_fit_raises_on_too_many_languages():
    train_df = make_df(DOCUMENTS, [(n, "text", str(n)) for n in range(300)])
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_languages(train_df)


def test_ngrams_ignore_case_digits_and_punctuation():
    ngrams, counts = count_ngrams("ab ab")
    assert sorted(counts) == [1] * 3 + [2] * 8 + [3]
    assert np.array_equal(count_ngrams("12 AB,\n\tAb!"), (ngrams, counts))


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    expected = count_ngrams(prose(1, 500))
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert np.array_equal(count_ngrams(prose(1, 500)), expected)
