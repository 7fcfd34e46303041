"""Tests for the unigram and PPM language models against in-memory reference implementations."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from dewline.llm import ppm, queries
from dewline.llm.ppm import fit_ppm
from dewline.llm.tallies import most_frequent
from dewline.llm.unigram import fit_unigrams
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.rows import make_df, collect_records, values

TRAINING_TEXTS = [*map(prose, range(20)), prose(0), "Éa BB", None]
EVAL_TEXTS = [prose(0), prose(50), prose(51, 20, "ès"), "éA bb", *EDGE_CASE_TEXTS]


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(training_texts, texts) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / smoothed_total) for count in freqs),
        )
        for freqs in ([counts[token] for token in tokenize(text)] for text in texts)
    ]


def reference_ppm_scores(training_texts, texts, order: int) -> list[float]:
    def iter_contexts(text):
        data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for text in training_texts for step in iter_contexts(text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def compute_probability(contexts, byte) -> float:
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            candidates = {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }
            if byte in candidates:
                return escape_prob * (candidates[byte] - 0.5) / sum(candidates.values())
            if candidates:
                escape_prob *= len(candidates) / 2 / sum(candidates.values())
            excluded.update(candidates)
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(compute_probability(*step)) for step in iter_contexts(text))
        for text in texts
    ]


def test_report_matches_reference_models(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    held_out = [crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    texts = [doc["text"] for doc in docs]
    training_texts = [
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    ]
    report = collect_records(queries.language_model_scores(spark, small_data), "doc_id")
    assert [row["held_out"] for row in report] == held_out
    assert {row["train_tokens"] for row in report} == {
        sum(len(tokenize(t)) for t in training_texts)
    }
    assert [(row["n_tokens"], row["n_known"], row["base_score"]) for row in report] == [
        pytest.approx(scores)
        for scores in reference_unigram_scores(training_texts, texts)
    ]
    assert [row["score"] for row in report] == pytest.approx(
        reference_ppm_scores(training_texts, texts, 4)
    )


@pytest.mark.parametrize("max_broadcast", [0, 30])
def test_unigram_scores_are_independent_of_broadcast_limit(max_broadcast):
    docs_df = with_clashing_columns(make_documents(*EVAL_TEXTS))
    scored_df = fit_unigrams(make_documents(*TRAINING_TEXTS)).score(
        docs_df.union(docs_df), max_broadcast
    )
    expected = [
        pytest.approx(row)
        for row in reference_unigram_scores(TRAINING_TEXTS, EVAL_TEXTS)
        for _ in "12"
    ]
    assert values(scored_df, "n_tokens", "n_known", "score", by="doc_id") == expected


@pytest.mark.parametrize(("order", "max_broadcast"), [(0, 5), (2, 0), (6, 300)])
def test_ppm_scores_match_reference(order, max_broadcast):
    docs_df = with_clashing_columns(make_documents(*EVAL_TEXTS))
    scored_df = fit_ppm(make_documents(*TRAINING_TEXTS), order).score(
        docs_df.union(docs_df), max_broadcast
    )
    expected = [
        score
        for score in reference_ppm_scores(TRAINING_TEXTS, EVAL_TEXTS, order)
        for _ in "12"
    ]
    assert values(scored_df, "score", by="doc_id") == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one():
    contexts = [
        int.from_bytes(context) for context in (b"ka", b"qa", b"qq", b"\xff\xff")
    ]
    ngrams_df = make_df(
        {"unit": "bigint"}, [(256 * c + byte,) for c in contexts for byte in range(256)]
    )
    prob_sums = Counter()
    for ngram, score in values(
        fit_ppm(make_documents(*TRAINING_TEXTS), 2).score_grams(ngrams_df),
        "unit",
        "score",
    ):
        prob_sums[ngram // 256] += 10**score
    assert list(prob_sums.values()) == pytest.approx([1] * 4)


def test_ppm_counts_and_scores_across_chunk_boundaries():
    size = 3 * ppm.CHUNK_SIZE
    docs_df = make_df(DOCUMENTS, [(None, "a" * size)])
    (actual,) = values(fit_ppm(docs_df, order=1).score(docs_df), "score")
    transitions = [(1, 0.5), (size - 1, (size - 1.5) / size), (1, 0.5 / size)]
    assert actual == pytest.approx(
        sum(count * math.log10(prob) for count, prob in transitions)
    )


def test_models_fitted_on_empty_corpus_are_uniform():
    docs_df = make_documents("ab", None)
    assert values(
        fit_ppm(make_documents()).score(docs_df), "bits_per_byte"
    ) == pytest.approx([8, 8])
    assert values(
        fit_unigrams(make_documents()).score(docs_df), "n_known", "score"
    ) == [(0, 0), (0, 0)]


@pytest.mark.parametrize(
    ("limit", "kept"), [(0, []), (2, [100]), (3, [4, 7, 100]), (9, [2, 4, 7, 100])]
)
def test_most_frequent_respects_broadcast_limit(limit, kept):
    counts_df = make_df({"count": "bigint"}, [(1,), (2,), (4,), (7,), (100,)])
    assert values(most_frequent(counts_df, limit), "count") == kept
