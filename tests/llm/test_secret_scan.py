"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from dewline.llm import queries
from dewline.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
)
from dewline.llm.secret_scan import (
    P_VALUE_THRESHOLDS,
    find_secrets,
    fit_thresholds,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.rows import collect_records, values

KEY = "".join(random.Random(0).choices(ALPHABETS["base62"], k=32))


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def collect_spans(*texts: str | None) -> list[list[tuple]]:
    spans_per_doc = values(find_secrets(make_documents(*texts)), "secrets", by="doc_id")
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def test_known_patterns_match_reference_regex_search(spark, medium_data):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    report = collect_records(queries.secret_report(spark, medium_data), "doc_id")
    for doc, row in zip(read_table_rows(medium_data, "documents"), report, strict=True):
        text = doc["text"]
        spans_by_kind = {
            "assign": [
                m.span()
                for m in re.finditer(assign_pattern, text, re.I | re.A)
                if len(m[2]) >= 12
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
            ],
            "hex": [
                m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
            ],
        }
        spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda s: s[1],
        )
        expected = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in spans_by_kind] == list(
            map(len, spans_by_kind.values())
        )
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("random")
        ] == expected
        assert expected or not row["spans"]


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    texts = ["😀 API_KEY': 'aaaaaaaaaaaaaaaa'", f"{'0' * 16}apikey=zzzzzzzzzzzz", None]
    make_documents(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_report(spark, str(tmp_path))
    assert values(report_df, "spans", "base_sha256", by="doc_id") == [
        (spans, sha256(spans.encode()).hexdigest())
        for spans in ("assign:2:29,hex:13:29", "hex:0:17,assign:16:35", "")
    ]


def test_spans_use_code_point_offsets_and_exclude_short_matches():
    assert collect_spans(
        "😀 API_KEY': 'aaaaaaaaaaaaaaaa'",
        "passwd=elevenchars",
        "token=secret= aaaa-aaaa-aaaa",
        "ſecret=zzzzzzzzzzzzzz",
        f"AKIA{'X' * 13} AKIA{'X' * 14}",
    ) == [[("assign", 13, 29), ("hex", 13, 29)], [], [], [], [("access", 18, 36)]]


def test_detects_random_tokens_without_keywords():
    assert collect_spans(
        f"use {KEY} here", f"/srv/some-long-folder-name/another_folder/{KEY}"
    ) == [
        [("random", 4, 36)],
        [("random", 42, 74)],
    ]


def test_detects_heavily_duplicated_key():
    assert randomness_p_value(KEY, "base62") < P_VALUE_THRESHOLDS[-1]
    assert collect_spans(*[KEY] * 500) == [[("random", 0, 32)]] * 500


def test_ignores_words_identifiers_and_predictable_sequences():
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "test_that_long_names_are_left_alone",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "aB1" * 12,
    ]
    assert not any(collect_spans(*non_secrets, *EDGE_CASE_TEXTS))


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [24, 100])
def test_random_token_p_values_are_uniformly_distributed(encoding, length):
    rng = random.Random(1)
    p_values = np.array(
        [
            randomness_p_value(random_token(rng, encoding, length), encoding)
            for _ in range(600)
        ]
    )
    assert (p_values >= P_VALUE_THRESHOLDS[0]).mean() >= 0.98
    assert (p_values >= 0.25).mean() == pytest.approx(0.75, abs=0.07)


def test_randomness_helpers_return_known_values():
    assert [
        chi_squared_tail(*case) for case in [(3.841, 1), (5.991, 2), (24.996, 15)]
    ] == (pytest.approx([0.05] * 3, abs=1e-4))
    # With 10 values per class, the expected number of runs is 11 (standard deviation 2.176).
    assert runs_test(np.arange(20) < 10) == pytest.approx(3.55e-5, rel=0.01)
    assert runs_test(np.arange(20) % 2 == 0) == pytest.approx(3.55e-5, rel=0.01)
    assert serial_correlation_test(np.arange(40)) < 1e-6
    assert [infer_encoding(t) for t in ("0f", "Z7", "z0", "aA", "a+", "a_", "+_")] == [
        *("hex", "base32", "base36", "base62", "base64", "base64_url", None)
    ]


def test_threshold_increases_only_for_lengths_with_many_identifiers():
    rng = random.Random(2)
    parts = "get Set Id By Url To Api V2 Max Key Of Db Io X64 Utf8 On Is Map".split()
    identifiers = {"".join(rng.choices(parts, k=12))[:21] for _ in range(3000)}
    short_tokens, long_tokens = (
        [random_token(rng, "base62", size) for _ in range(200)] for size in (21, 60)
    )
    docs_df = make_documents(
        " ".join(identifiers), " ".join(short_tokens), " ".join(long_tokens)
    )
    thresholds = fit_thresholds(docs_df, 0.05)
    assert thresholds["base62", 8] > thresholds["base62", 11] == P_VALUE_THRESHOLDS[0]

    false_positives, short_detections, long_detections = map(
        len, values(find_secrets(docs_df), "secrets", by="doc_id")
    )
    baseline_false_positives = sum(
        randomness_p_value(name, "base62") >= P_VALUE_THRESHOLDS[0]
        for name in identifiers
    )
    assert false_positives < baseline_false_positives / 2
    assert short_detections >= 130 and long_detections >= 196


def test_redaction_merges_overlapping_spans_and_preserves_other_text():
    long_text = prose(1, 200_000)
    texts = [f'token = "{KEY}" é {"0a1b" * 5}', f"{long_text} {KEY}", *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(make_documents(*texts))
    redacted_df = redact_secrets(docs_df.union(docs_df))
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        'token = "[REDACTED]" é [REDACTED]',
        f"{long_text} [REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
    assert values(redacted_df, "text", by="doc_id") == [
        text for text in expected for _ in range(2)
    ]
    assert dict(find_secrets(docs_df).dtypes)["secrets"].startswith("array<struct<kind")
