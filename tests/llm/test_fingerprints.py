"""Tests for prefix hashing, checked against direct string comparison."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dewline.llm import queries
from dewline.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    with_common_extensions,
    with_fingerprints,
)
from dewline.llm.neighbours import with_next_text
from dewline.llm.reference_sql import EDITED_TEXTS_SQL
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.rows import make_df, collect_records, values

PAIRS = {
    "doc_id": "bigint",
    "text": "string",
    "other": "string",
    "i": "int",
    "j": "int",
}
TEXTS = st.text("ab\x00😀", max_size=12)
PLACES = st.integers(0, 12)


def test_report_matches_sql_and_distinguishes_edits_from_neighbours(spark, medium_data):
    report = (
        queries.fingerprint_sensitivity(spark, medium_data).toArrow().sort_by("doc_id")
    )
    assert_same_table(report.select(range(3)), run_sql(EDITED_TEXTS_SQL, medium_data))
    texts = [doc["text"] for doc in read_table_rows(medium_data, "documents")]
    fingerprints = report["fingerprint"].to_pylist()
    assert (
        len(set(fingerprints))
        == len(set(texts))
        == len(set(zip(fingerprints, texts, strict=True)))
    )
    assert report["near_edited"].to_numpy().min() >= 0.75
    assert report["near_next"].to_numpy().mean() < 0.05


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXTS, PLACES, TEXTS, PLACES, PLACES)
def test_spans_and_extensions_match_string_comparison(a, i, b, j, length):
    hashes_a = PrefixHashes(a)
    hashes_b = PrefixHashes(b)
    spans_in_bounds = i + length <= len(a) and j + length <= len(b)
    assert hashes_a.span_equals(i, hashes_b, j, length) == (
        spans_in_bounds and a[i:][:length] == b[j:][:length]
    )
    offsets_in_bounds = i <= len(a) and j <= len(b)
    assert hashes_a.extension(i, hashes_b, j) == offsets_in_bounds * len(
        commonprefix([a[i:], b[j:]])
    )
    suffix_length = len(commonprefix([a[:i][::-1], b[:j][::-1]]))
    assert (
        hashes_a.extension(i, hashes_b, j, backward=True)
        == offsets_in_bounds * suffix_length
    )


def test_long_text_fingerprint_matches_polynomial_hash():
    text = prose(1, 30_000) + "\U0010ffff" * 70_000
    expected = f"{len(text):08x}"
    for modulus, base in HASH_PARAMS:
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % modulus
        expected += f"{value:08x}"
    assert PrefixHashes(text).fingerprint == expected


def test_similarity_is_fraction_in_common_prefix_and_suffix():
    cases = [
        ("abcXe", "abcYYe"),
        ("aaa", "aa"),
        (None, ""),
        ("a", None),
        ("é😀", "é😀"),
    ]
    pairs_df = with_clashing_columns(
        make_df(PAIRS, [(n, *case) for n, case in enumerate(cases)])
    )
    records = collect_records(with_fingerprints(pairs_df, "other"), "doc_id")
    matches = [tuple(row["other_match"].values()) for row in records]
    expected = [(3, 1, 4 / 6), (2, 0, 2 / 3), (0, 0, 1), (0, 0, 0), (2, 0, 1)]
    assert [match[1:] for match in matches] == expected
    same_fingerprint = [
        row["fingerprint"] == match[0]
        for row, match in zip(records, matches, strict=True)
    ]
    assert same_fingerprint == [False, False, True, False, True]


def test_seed_match_extends_to_full_common_substring():
    passage = prose(2, 100_000)
    cases = [
        (0, f"one<{passage}>", f"other[{passage}]", 504, 506),
        (1, "a", "a", None, 0),
        (2,),
    ]
    extended_df = with_common_extensions(
        make_df(PAIRS, cases), col("i"), "other", col("j")
    )
    actual = values(extended_df, "agree_before", "agree_after", by="doc_id")
    assert actual == [(500, len(passage) - 500), (0, 0), (0, 0)]


@pytest.mark.parametrize(
    ("size", "block_rows"), [(0, 5), (1, 5), (200, 1), (200, 7), (200, 999)]
)
def test_pairs_each_document_with_next_across_blocks(size, block_rows):
    rng = random.Random(7)
    ids = [None, -5, 2**62 + 1, 2**62 + 2, *range(0, 900, 7)]
    rows = [
        (rng.choice(ids), rng.choice([*EDGE_CASE_TEXTS, f"text {n}"]))
        for n in range(size)
    ]
    sorted_rows = sorted(((key is not None, key, text or "") for key, text in rows))
    expected = [
        (*row[1:], sorted_rows[(n + 1) % size][2]) for n, row in enumerate(sorted_rows)
    ]
    actual = with_next_text(
        with_clashing_columns(make_df(DOCUMENTS, rows)), block_rows
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
