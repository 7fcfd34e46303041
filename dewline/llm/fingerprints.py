"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

Once a text's prefix array is built, any two spans can be compared in constant time, and the longest
common extension of two positions is found by binary search. The 62-bit hash makes accidental
collisions unlikely, but is not collision-resistant against adversarial input.
"""

from bisect import bisect_left
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from dewline.llm.batches import annotate, code_points, sanitize_text

# (prime modulus, base) for each of two independent hashes.
HASH_PARAMS = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))

_BLOCK_SIZE = 1 << 16


class PrefixHashes:
    """Polynomial hashes of every prefix of a text: ``sum((code point + 1) * base ** position)``."""

    def __init__(self, text: str):
        self.length = len(text)
        sums = np.zeros((len(HASH_PARAMS), len(text) + 1), np.uint32)
        for start in range(0, len(text), _BLOCK_SIZE):
            symbols = code_points(text[start : start + _BLOCK_SIZE]) + np.uint64(1)
            for row, (modulus, base) in zip(sums, HASH_PARAMS, strict=True):
                terms = _modulo(
                    symbols * _powers(modulus, base)[: len(symbols)], modulus
                )
                if start:
                    terms = _modulo(terms * pow(base, start, modulus), modulus)
                terms[0] += row[start]
                row[start + 1 : start + 1 + len(terms)] = _modulo(
                    terms.cumsum(), modulus
                )
        self._sums = [memoryview(row) for row in sums]

    @property
    def fingerprint(self) -> str:
        """The length and both hashes of the whole text, as 24 hex digits."""
        return "".join(
            f"{part:08x}" for part in (self.length, *(row[-1] for row in self._sums))
        )

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the two spans are equal, or False if either is out of bounds."""
        max_length = min(self.length - start, other.length - other_start)
        in_bounds = min(start, other_start) >= 0 and 0 <= length <= max_length
        return in_bounds and not self._comparison(start, other, other_start)(length)

    def extension(
        self,
        start: int,
        other: "PrefixHashes",
        other_start: int,
        backward: bool = False,
    ) -> int:
        """Return how many code points match, going forward or backward from the two positions."""
        if not (0 <= start <= self.length and 0 <= other_start <= other.length):
            return 0
        if backward:
            lengths = range(-1, -min(start, other_start) - 1, -1)
        else:
            lengths = range(1, min(self.length - start, other.length - other_start) + 1)
        differs = self._comparison(start, other, other_start)
        return (
            0
            if not lengths or differs(lengths[0])
            else bisect_left(lengths, True, key=differs)
        )

    def _comparison(self, start: int, other: "PrefixHashes", other_start: int):
        """Build a predicate for whether spans of a signed length differ at the two positions."""
        aligned = [
            (sums, other_sums, pow(base, other_start - start, modulus), modulus)
            for sums, other_sums, (modulus, base) in zip(
                self._sums, other._sums, HASH_PARAMS, strict=True
            )
        ]

        def differs(length: int) -> bool:
            for sums, other_sums, shift, modulus in aligned:
                span = (sums[start + length] - sums[start]) * shift
                if (
                    span - other_sums[other_start + length] + other_sums[other_start]
                ) % modulus:
                    return True
            return False

        return differs


def with_fingerprints(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Add the text's ``fingerprint`` and a ``<name>_match`` struct for each of ``other_cols``.

    Each struct holds the other text's ``fingerprint``, the non-overlapping ``common_prefix`` and
    ``common_suffix`` lengths in code points, and ``likeness``, the fraction of the longer text they
    cover. Equal texts, including two empty or null ones, have equal fingerprints and likeness 1.
    Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """

    def compare_batch(*columns: pa.Array) -> list[tuple]:
        # Cache the hashes, since each text appears twice when comparing adjacent documents.
        get_hashes = lru_cache(2 * len(columns))(PrefixHashes)
        return [
            (
                get_hashes(text).fingerprint,
                *(
                    _compare_texts(get_hashes(text), get_hashes(other))
                    for other in rest
                ),
            )
            for text, *rest in zip(
                *(column.to_pylist() for column in columns), strict=True
            )
        ]

    match_type = "struct<fingerprint string, common_prefix long, common_suffix long, likeness double>"
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{other}_match` {match_type}" for other in other_cols),
        ]
    )
    return annotate(
        docs,
        schema,
        compare_batch,
        [sanitize_text(name) for name in ("text", *other_cols)],
    )


def with_common_extensions(
    pairs: DataFrame, start: Column, other_col: str, other_start: Column
) -> DataFrame:
    """Extend a seed match between ``text`` and ``other_col`` from the given zero-based positions.

    Adds ``agree_before`` and ``agree_after``, the backward and forward match lengths in code
    points. Spans starting at the positions are equal up to length ``agree_after``. Both are 0 if
    either position is null or out of bounds.
    """

    def extend_matches(*columns: pa.Array) -> list[tuple]:
        get_hashes = lru_cache(4)(PrefixHashes)
        return [
            tuple(
                get_hashes(a).extension(i, get_hashes(b), j, backward)
                for backward in (True, False)
            )
            for a, b, i, j in zip(
                *(column.to_pylist() for column in columns), strict=True
            )
        ]

    positions = (coalesce(pos.cast("long"), lit(-1)) for pos in (start, other_start))
    inputs = [sanitize_text(), sanitize_text(other_col), *positions]
    return annotate(
        pairs, "agree_before long, agree_after long", extend_matches, inputs
    )


def _compare_texts(
    left: PrefixHashes, right: PrefixHashes
) -> tuple[str, int, int, float]:
    shorter, longer = sorted((left.length, right.length))
    prefix = left.extension(0, right, 0)
    suffix = min(
        left.extension(left.length, right, right.length, backward=True),
        shorter - prefix,
    )
    return (
        right.fingerprint,
        prefix,
        suffix,
        (prefix + suffix) / longer if longer else 1.0,
    )


@cache
def _powers(modulus: int, base: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < _BLOCK_SIZE:
        powers = np.append(
            powers, _modulo(powers * pow(base, len(powers), modulus), modulus)
        )
    return powers


def _modulo(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` via division by a constant, several times faster in NumPy."""
    return values - values // modulus * modulus
