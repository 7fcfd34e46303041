"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from dewline.llm.batches import annotate
from dewline.llm.hamming_join import find_close_pairs
from dewline.llm.selection import select_by_key, text_key
from dewline.operators.components import connected_components
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

SEED = 42

# Chunks end on word boundaries and are sized to limit memory use and avoid 16-bit count overflow.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is
    counted. A text shorter than a shingle is treated as one shingle, and a text with no words has
    fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shifted = (words[offset:] for offset in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles, words = num_shingles + len(hashes), words[len(hashes) :]
    if words and not num_shingles:
        return np.uint64(xxh64_intdigest(b" ".join(words), SEED)).view(np.int64).item()
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, or null if all its ids are null. Texts with no
    words have fingerprint 0 and are linked normally. Texts are never shuffled, and fingerprints are
    deduplicated before the search. Duplicate rows are preserved, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "text_key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id.

    All columns are preserved. A row with a null id is kept only if all ids in its group are null.
    Ties on id are broken by text hash. Texts in different groups are never deduplicated against
    each other.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("text_key", expr("text_key <=> first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = select_by_key(docs, duplicate_keys, listed=False)
    repeated_docs = select_by_key(docs, duplicate_keys.filter("stays"), listed=True)
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``text_key``, ``fingerprint`` and its group's smallest key as ``first``."""

    def compute_fingerprints(texts: pa.Array) -> list[tuple]:
        return [
            (simhash(text, shingle_words),)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    fingerprints = materialize(
        annotate(docs, "fingerprint long", compute_fingerprints).select(
            text_key(), "fingerprint"
        )
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(_min_text_key("text_key").alias("own"))
    )
    components = connected_components(
        find_close_pairs(vertices, max_distance, spanning=True)
    )
    members = materialize(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = members.groupBy("component").agg(_min_text_key("own").alias("least"))
    canonical_keys = lookup_join(members, min_keys, "component").select(
        "fingerprint", "least"
    )
    groups = vertices.join(canonical_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("least", "own").alias("first")
    )
    return lookup_join(fingerprints, groups, "fingerprint")


def _min_text_key(key_col: str) -> Column:
    """Aggregate to the smallest text key, ordering null ids last."""
    return expr(f"min_by({key_col}, struct({key_col}.doc_id IS NULL, {key_col}))")
