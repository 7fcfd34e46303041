"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import math
import random
import re
from fractions import Fraction

import pytest

from dewline.llm import decontamination, queries
from dewline.llm.decontamination import drop_contaminated, find_contamination
from dewline.llm.reference_sql import CONTAMINATION_SQL
from tests.compare import assert_same_table, explain_plan, run_sql
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.rows import make_df, collect_records, values


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(
    text, items, size: int, width: int, containment: float
) -> tuple[set, set]:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for window in (
            item[n : n + size] for n in range(max(len(item) - size + 1, bool(item)))
        ):
            k = min(width, len(window))
            offsets = range(len(window) - k + 1)
            for start in range(len(words) - len(window) + 1):
                overlap = sum(
                    words[start + o : start + o + k] == window[o : o + k]
                    for o in offsets
                )
                if overlap >= math.ceil(len(offsets) * Fraction(str(containment))):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return hit_positions, item_ids - {None}


def test_report_matches_reference_sql(spark, medium_data):
    report = queries.contamination_report(spark, medium_data).toArrow()
    assert_same_table(report, run_sql(CONTAMINATION_SQL, medium_data))
    assert 0 < sum(report["contaminated"].to_pylist()) < 100


@pytest.mark.parametrize(
    ("size", "width", "containment"), [(10, 5, 1.0), (10, 1, 0.9), (8, 3, 0.6)]
)
def test_hits_match_brute_force_search(size, width, containment):
    rng = random.Random(6)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "_", ", "]) for _ in range(length)
        )

    items = [(n, random_text(rng.randrange(8, 15))) for n in range(8)]
    items += [
        (8, "É"),
        (9, "x y"),
        (9, "p q r"),
        (10, None),
        (11, "?!"),
        (None, "lost"),
        items[0],
    ]
    texts = [random_text(rng.randrange(60)) for _ in range(60)]
    texts += [items[1][1], "é", "É X-Y", "x", "p q", "P q R lost", *EDGE_CASE_TEXTS]
    docs = with_clashing_columns(make_documents(*texts))
    benchmark = with_clashing_columns(make_df(BENCHMARK, items))
    results = collect_records(
        find_contamination(docs.union(docs), benchmark, size, width, containment)
    )
    assert len(results) == 2 * len(texts)
    for row in results:
        text = texts[row["doc_id"]]
        hit_positions, item_ids = brute_force_matches(
            text, items, size, width, containment
        )
        assert (row["n_words"], row["n_hit"]) == (
            len(split_words(text)),
            len(hit_positions),
        )
        span_positions = [
            n for span in row["spans"] for n in range(span["start"], span["end"])
        ]
        assert span_positions == sorted(hit_positions)
        assert row["item_ids"] == sorted(item_ids)


def test_detects_passage_at_end_of_long_text_without_python_udfs(written_plans):
    item = prose(1, 12, "br")
    docs = make_df(
        DOCUMENTS, [(None, f"{prose(2, 300_000)} {item}"), (1, prose(3)), (2, None)]
    )
    clean_df = drop_contaminated(docs, make_df(BENCHMARK, [(0, item)]))
    assert values(clean_df, "doc_id") == [1, 2]
    plans = "".join([*written_plans, explain_plan(clean_df)])
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_common_phrase_is_excluded_from_join(monkeypatch):
    original_verified = decontamination._verified
    offsets = []

    def spy(occurrences, prefixes):
        offsets.extend(values(prefixes, "offset"))
        return original_verified(occurrences, prefixes)

    monkeypatch.setattr(decontamination, "_verified", spy)
    item = "which of the following is true about the made-up zorg"
    docs = make_documents(
        item, *["which of the following is true about the weather"] * 50
    )
    result_df = find_contamination(docs, make_df(BENCHMARK, [(0, item)]))
    assert values(result_df, "n_hit", by="doc_id") == [11] + [0] * 50
    assert offsets == [3, 4]


def test_empty_benchmark_produces_no_hits():
    result_df = find_contamination(
        make_documents("some words", None), make_df(BENCHMARK, [])
    )
    assert values(result_df, "n_words", "n_hit", "item_ids", by="doc_id") == [
        (2, 0, []),
        (0, 0, []),
    ]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_same_doc_id_are_checked_independently(doc_id):
    item, clean = prose(1, 12, "br"), prose(2, 30)
    docs = make_df(
        DOCUMENTS, [(doc_id, text) for text in (item, item, clean, f"{clean} {item}")]
    )
    benchmark = make_df(BENCHMARK, [(0, item)])
    results = values(find_contamination(docs, benchmark), "n_words", "n_hit")
    assert results == [(12, 12), (12, 12), (30, 0), (42, 12)]
    assert values(drop_contaminated(docs, benchmark), "text") == [clean]
