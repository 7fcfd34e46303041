"""Tests for the quality and toxicity classifiers. The toxic and low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dewline.llm import queries
from dewline.llm.boosting import boost, sigmoid
from dewline.llm.lexicon import Mentions, NormalizedWords, compute_term_weights
from dewline.llm.quality import STATISTICS, fit_quality, lasso_logistic, with_statistics
from dewline.llm.selection import labelled_sample
from dewline.llm.toxicity import fit_toxicity, isotonic_knots
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import make_df, collect_records, values

CLASSIFIERS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_data, query, label, threshold
):
    scored = collect_records(query(spark, large_data), "doc_id")
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)
        for r in scored
    )
    held_out = [
        row
        for row in read_table_rows(large_data, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for target in (0, 1):
        predicted = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row[label] == target
        ]
        assert predicted.count(target) >= 0.9 * len(predicted)


@pytest.mark.parametrize("query", [query for query, _, _ in CLASSIFIERS])
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, small_data, tmp_path, query
):
    scored = collect_records(query(spark, small_data), "doc_id")
    labels = [
        (row["doc_id"], 1 - row["quality"], 1 - row["toxic"]) if is_held_out else row
        for row in read_table_rows(small_data, "labels")
        for is_held_out in [scored[row["doc_id"]]["held_out"]]
    ]
    docs = [
        (row["doc_id"], row["text"])
        for row in reversed(read_table_rows(small_data, "documents"))
    ]
    assert (
        collect_records(
            query(spark, write_corpus(tmp_path, docs, labels=labels)), "doc_id"
        )
        == scored
    )


def test_statistics_match_hand_computed_values():
    example, blank = collect_records(
        with_statistics(make_documents("GO GO now!\n12 |\n12 |", " \n ")), "doc_id"
    )
    per_word = [
        7,
        14 / 7,
        6 / 7,
        4 / 7,
        2 / 7,
        1 / 7,
        2 / 7,
        4 / 7,
        3 / 7,
        4 / 7,
        1 / 7,
    ]
    assert [example[name] for name in STATISTICS] == pytest.approx(
        [*per_word, 7 / 3, 2 / 3, 1 / 3]
    )
    assert not any(blank[name] for name in STATISTICS)


def test_quality_model_learns_conjunction_with_few_rules():
    texts = [prose(n, 20 + n % 2 * 80) for n in range(200)]
    texts = [text.upper() if n % 4 < 2 else text for n, text in enumerate(texts)]
    labels = [int(n % 4 == 3) for n in range(200)]
    docs = with_clashing_columns(
        make_documents(*texts, prose(0, 300_000), *EDGE_CASE_TEXTS)
    )
    model = fit_quality(
        docs, with_clashing_columns(make_df(LABELS, list(enumerate(labels))))
    )
    assert len(model.rules) <= 10 and any(" AND " in rule for rule in model.rules)
    scores = values(model.score(docs), "score", by="doc_id")
    assert [round(score) for score in scores[:200]] == labels
    assert all(0 <= score <= 1 for score in scores)


def test_tree_predictions_match_generated_sql(spark):
    features = np.random.default_rng(1).normal(size=(400, 3)).round(1)
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > -0.5)).astype(int)
    trees = boost(features, labels, trees=20, depth=3)
    margins = sum(tree.predict(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    df = spark.createDataFrame(
        pa.table([np.arange(400), *features.T], ["n", "a", "b", "c"])
    )
    margin_sql = " + ".join(tree.sql("abc") for tree in trees)
    assert values(
        df.selectExpr("n", f"{margin_sql} AS m"), "m", by="n"
    ) == pytest.approx(margins)


def test_monotonic_constraint_prevents_decreasing_split():
    features = np.arange(40.0)[:, None]
    labels = (features[:, 0] < 20).astype(int)
    assert boost(features, labels, trees=1, depth=1)[1].test is not None
    assert boost(features, labels, trees=1, depth=1, rising=[0])[1].test is None


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(2)
    design = np.column_stack([np.ones(2000, bool), rng.random((2000, 20)) < 0.4])
    labels = (
        rng.random(2000) < sigmoid(2.0 * design[:, 1] - 3.0 * design[:, 2])
    ).astype(int)
    weights = lasso_logistic(design, labels, penalty=0.02)
    gradient = design.T @ (labels - sigmoid(design @ weights)) / 2000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert gradient[:3] == pytest.approx([0, 0.02, -0.02], abs=1e-4)
    assert np.abs(gradient).max() <= 0.0201


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(3)
    margins = rng.integers(0, 15, 80).astype(float)
    labels = (rng.random(80) < margins / 15).astype(int)
    points = np.unique(margins)

    def mean_label(low: float, high: float) -> float:
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label(a, b) for b in points[points >= x])
            for a in points[points <= x]
        )
        for x in points
    ]
    knots = np.array(isotonic_knots(margins, labels))
    assert np.interp(points, *knots.T) == pytest.approx(expected)


def test_obfuscation_is_normalized_and_proximity_is_per_document():
    normalized = NormalizedWords(
        pa.array(["YOU id1ot, $cum... stuuupid l.o.s.e.r!", "you", "idiot"])
    )
    tokens = normalized.plain.take(normalized.words.codes).to_pylist()
    assert tokens == ["you", "idiot", "scum", "stupid", "loser", "you", "idiot"]
    mentions = normalized.mentions(pa.array(["idio*", "loser"]))
    assert list(zip(*mentions, strict=True)) == [
        (0, 0, 1, 1),
        (0, 1, 1, 1),
        (2, 0, 1, 0),
    ]


def test_term_that_only_co_occurs_gets_near_zero_weight():
    labels = np.array([1] * 20 + [0] * 20)
    rows = np.array([*range(20), *range(8)])
    terms = np.array([0] * 20 + [1] * 8)
    toxic_rates, weights = compute_term_weights(
        Mentions(rows, terms, rows, rows), labels, np.ones(40, bool), 2
    )
    assert toxic_rates == pytest.approx([18 / 22, 6 / 10])
    assert weights[0] > 0.85 and weights[1] < 0.01


def test_detects_unseen_forms_of_learned_stem_anywhere_in_text():
    texts = [
        prose(n, 50 + n % 25) + f" zorglub{chr(97 + n % 23)}" * (n % 6 == 0)
        for n in range(300)
    ]
    labels = make_df(LABELS, [(n, None, int(n % 6 == 0)) for n in range(300)])
    model = fit_toxicity(
        with_clashing_columns(make_documents(*texts)), with_clashing_columns(labels)
    )
    unseen_docs = make_documents(
        prose(900) + " Z0rglubbish!",
        prose(901),
        *EDGE_CASE_TEXTS,
        prose(9, 300_000) + " zorglubs",
    )
    scored = collect_records(model.score(with_clashing_columns(unseen_docs)), "doc_id")
    assert [round(row["score"]) for row in scored[:-1]] == [1] + [0] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert scored[-1]["lexicon_evidence"] > 0


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    ("mark", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(fit, mark, low, high):
    docs = make_documents(*map(prose, range(10)), None)
    model = fit(docs, make_df(LABELS, [(n, mark, mark) for n in range(20)]))
    (score,) = set(values(model.score(docs), "score"))
    assert low <= score <= high


def test_sample_is_bounded_and_ignores_duplicates_and_partitioning():
    docs = make_documents(*(f"text {n}" if n % 3 else "copy" for n in range(900)))
    labels = docs.select("doc_id", lit(1).alias("toxic"))
    sample = values(
        labelled_sample(docs.union(docs), labels.union(labels), "toxic", 90), "text"
    )
    assert 45 <= len(sample) == len(set(sample)) <= 90
    assert (
        values(labelled_sample(docs.repartition(7), labels, "toxic", 90), "text")
        == sample
    )
