"""Language identification with a nearest-centroid classifier on character n-gram TF-IDF vectors."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, explode, lit, row_number, xxhash64

from dewline.llm.batches import annotate, code_points, sanitize_text
from dewline.llm.selection import oversampling_fraction, uniform_hash
from dewline.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
DIMENSIONS = 1 << 16
MAX_CENTROIDS = 1024

_LETTER = regex.compile(r"\p{L}")
_SPACE = ord(" ")
_WINDOW = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Each column of ``centroids`` is a unit vector with an associated language and scatter. Sampling
    noise puts short texts far from every centroid, so the expected cosine similarity of a text with
    ``n`` n-grams is ``1 / sqrt(1 + scatter / n)``, with ``n`` capped at ``usual_grams``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: np.ndarray
    usual_grams: np.ndarray

    def identify(self, docs: DataFrame, min_closeness: float = 0.4) -> DataFrame:
        """Add ``lang_pred`` (nearest language), ``score`` (cosine similarity) and ``rejected``.

        A text is rejected if its score is below ``min_closeness`` times the expected score for its
        length. Ties go to the language that sorts first. Texts that are null or have no letters are
        labelled ``und``, score 0 and are rejected. A model with no languages also labels all other
        texts ``und``, but does not reject them. Duplicate rows are preserved, and existing columns
        with the same names are overwritten.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            "lang_pred string, score double, rejected boolean",
            lambda texts: [
                model.value.nearest(text, min_closeness) for text in texts.to_pylist()
            ],
        )

    def nearest(self, text: str, min_closeness: float) -> tuple[str, float, bool]:
        has_letter = _LETTER.search(text) is not None
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        ngrams, counts = count_ngrams(text)
        vector = _tf_idf(ngrams, counts, self.idf)
        cosines = vector @ self.centroids.take(ngrams, axis=0) / np.linalg.norm(vector)
        best = cosines.argmax()
        cosine = min(float(cosines[best]), 1.0)
        expected = (
            1 + self.scatter[best] / min(counts.sum(), self.usual_grams[best])
        ) ** -0.5
        return self.languages[best], cosine, bool(cosine < min_closeness * expected)


def fit_languages(
    docs: DataFrame, sample_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on the documents that have a ``lang`` label and at least one letter.

    Each language is clustered in a single task, using at most ``sample_per_language`` deduplicated
    documents. Because the model is broadcast, raises ``ValueError`` if it could have more than
    ``MAX_CENTROIDS`` centroids.
    """
    sample = _sample_per_language(
        docs, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    vectors = materialize(
        annotate(
            sample,
            "grams array<int>, counts array<long>",
            lambda texts: [count_ngrams(text) for text in texts.to_pylist()],
        ).select("lang", xxhash64("text").alias("key"), "grams", "counts")
    )
    doc_counts = (
        vectors.select(explode("grams").alias("gram")).groupBy("gram").count().toArrow()
    )
    doc_freq = np.bincount(
        doc_counts["gram"].to_numpy(), doc_counts["count"].to_numpy(), DIMENSIONS
    )
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_freq))).astype(np.float32)

    def cluster(group: pa.Table) -> pa.Table:
        return _cluster_language(group.sort_by("key"), idf, centroids_per_language)

    schema = "lang string, centroid array<float>, scatter double, usual_grams double"
    fitted = (
        vectors.groupBy("lang").applyInArrow(cluster, schema).toArrow().sort_by("lang")
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        fitted["lang"].to_pylist(),
        fitted["scatter"].to_numpy(),
        fitted["usual_grams"].to_numpy(),
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased text's hashed n-grams and counts, treating non-letters as spaces."""
    points = code_points(f" {text.lower()} ")
    is_letter = _word_character_mask().take(points)
    points = np.where(is_letter, points, _SPACE)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    windows = (_hash_ngrams(points, start) for start in range(0, len(points), _WINDOW))
    if len(points) <= _WINDOW:
        return np.unique(next(windows), return_counts=True)
    counts = sum(np.bincount(ngrams, minlength=DIMENSIONS) for ngrams in windows)
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _hash_ngrams(points: np.ndarray, start: int) -> np.ndarray:
    """Hash the n-grams that begin in the window at offset ``start``."""
    points = points[start : start + _WINDOW + MAX_NGRAM_LENGTH]
    hashes = np.zeros(len(points) + 1, np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ points[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes[:_WINDOW])
    return (np.concatenate(ngrams) >> 16).view(np.int32)


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask of letters and combining marks, indexed by code point."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", "".join(map(chr, range(0x40000)))):
        mask[match.start() : match.end()] = True
    return mask


def _tf_idf(ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts, dtype=np.float32)) * idf.take(ngrams)


def _sample_per_language(docs: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample up to ``size`` distinct ``(lang, text)`` rows per language.

    A hash filter downsamples each language to roughly ``size`` rows before ranking.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; ask for fewer centroids for each"
        )
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, oversampling_fraction(size, n)))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash("text")))
    return (
        labelled.filter(
            uniform_hash("doc_id") < (fractions[col("lang")] if counts else lit(0))
        )
        .filter(col("text").rlike(_LETTER.pattern))
        .select("lang", "text")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= size)
    )


def _cluster_language(
    vectors: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sparse vectors, with round-robin initialisation."""
    rows = pc.list_parent_indices(vectors["grams"]).to_numpy()
    ngrams, counts = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("grams", "counts")
    )
    values = _tf_idf(ngrams, counts, idf)
    values = values / np.sqrt(np.bincount(rows, values**2))[rows]
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(10):
        sums = np.bincount(
            labels[rows] * DIMENSIONS + ngrams, values, num_clusters * DIMENSIONS
        )
        sums = sums.reshape(num_clusters, DIMENSIONS)[np.unique(labels)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.stack(
            [np.bincount(rows, values * centroid[ngrams]) for centroid in centroids]
        )
        previous_labels = labels
        labels = cosines.argmax(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    lengths = np.bincount(rows, counts)
    median_length = np.median(lengths)
    scatter = np.median(
        np.minimum(lengths, median_length) * (cosines.max(axis=0) ** -2 - 1)
    )
    return pa.table(
        {
            "lang": vectors["lang"][: len(centroids)],
            "centroid": list(centroids.astype(np.float32)),
            "scatter": np.full(len(centroids), scatter),
            "usual_grams": np.full(len(centroids), median_length),
        }
    )
