"""Vantage-point trees over 64-bit fingerprints.

Each internal node partitions its fingerprints by whether their Hamming distance to a vantage point
is within a radius. By the triangle inequality, a query that lies ``g`` bits on one side of the
radius differs in at least ``g`` bits from every point on the other side.

Distances over all 64 bits concentrate around 32, so with that bound alone half of all queries would
visit both children of every node. Instead, the nodes on a path measure distance on disjoint bit
fields. Their lower bounds add up, so a search visits a number of leaves polynomial in the depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ALL_BITS = np.bitwise_or.reduce(_BIT_MASKS)
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Leaf:
    """A leaf node. ``members`` holds point indices; ``free`` masks the bits unused by ancestors."""

    number: int
    members: np.ndarray
    free: np.uint64


@dataclass(frozen=True)
class Fork:
    """An internal node. If ``afresh``, ``field`` reuses ancestor bits and the bound is reset."""

    vantage: np.uint64
    field: np.uint64
    radius: int
    afresh: bool
    inside: "Fork | Leaf"
    outside: "Fork | Leaf"


def field_width(num_points: int) -> int:
    """Return the bits per node so that 64 bits cover the tree depth, odd to allow even splits."""
    depth = max(1, math.ceil(math.log2(max(num_points, 1) / LEAF_SIZE)))
    return (64 // depth - 1) | 1


def build_tree(
    points: np.ndarray, leaf_size: int, width: int, free_bits: np.uint64 = _ALL_BITS
) -> Fork | Leaf:
    """Build a tree over distinct points, splitting on the ``width`` highest-variance free bits."""
    leaf_ids = count()

    def build_node(members: np.ndarray, free_bits: np.uint64) -> Fork | Leaf:
        if len(members) <= leaf_size:
            return Leaf(next(leaf_ids), members, free_bits)
        subset = points[members]
        bit_means = (subset[:: len(subset) // 256 + 1, None] & _BIT_MASKS != 0).mean(
            axis=0
        )
        variance = bit_means * (1 - bit_means)
        reset = bool(
            (variance * (free_bits & _BIT_MASKS != 0)).max() < variance.max() / 2
        )
        if reset:
            free_bits = _ALL_BITS
        variance *= free_bits & _BIT_MASKS != 0
        top_bits = np.argsort(-variance, kind="stable")[
            : min(width, np.count_nonzero(variance))
        ]
        mask = np.bitwise_or.reduce(_BIT_MASKS[top_bits])
        distances = np.bitwise_count((subset ^ subset[0]) & mask)
        radius = int(
            np.abs(np.bincount(distances).cumsum()[:-1] - len(subset) / 2).argmin()
        )
        sides = members[distances <= radius], members[distances > radius]
        return Fork(
            subset[0],
            mask,
            radius,
            reset,
            *(build_node(side, free_bits & ~mask) for side in sides),
        )

    return build_node(np.arange(len(points)), free_bits)


def search_tree(
    tree: Fork | Leaf,
    queries: np.ndarray,
    max_distance: int,
    slack: np.ndarray | None = None,
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield (leaf, query indices, slack) for queries that may be within ``max_distance`` of a leaf.

    A query's slack is ``max_distance`` minus the lower bounds accumulated along its path, in bits.
    """
    slack = np.full(len(queries), max_distance, np.int8) if slack is None else slack
    stack = [(tree, np.arange(len(queries)), slack)]
    while stack:
        node, indices, slack = stack.pop()
        if isinstance(node, Leaf):
            yield node, indices, slack
            continue
        distances = np.bitwise_count(
            (queries[indices] ^ node.vantage) & node.field
        ).astype(np.int8)
        excess = distances - node.radius
        for child, lower_bound in (node.inside, excess), (node.outside, 1 - excess):
            remaining = (max_distance if node.afresh else slack) - np.maximum(
                lower_bound, 0
            )
            if (in_range := remaining >= 0).any():
                stack.append((child, indices[in_range], remaining[in_range]))


def search(
    tree: Fork | Leaf,
    points: np.ndarray,
    queries: np.ndarray,
    max_distance: int,
    slack: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield all (query, point) index pairs within ``max_distance``, in bounded two-row batches."""
    pairs, num_pairs = [], 0
    for leaf, indices, _ in search_tree(tree, queries, max_distance, slack):
        for start in range(0, len(indices), 512):
            block = indices[start : start + 512]
            is_match = (
                np.bitwise_count(queries[block, None] ^ points[leaf.members])
                <= max_distance
            )
            query_idx, member_idx = np.divmod(
                np.flatnonzero(is_match), len(leaf.members)
            )
            pairs.append(np.stack([block[query_idx], leaf.members[member_idx]]))
            num_pairs += len(query_idx)
            if num_pairs >= _PAIRS_PER_BATCH:
                yield np.hstack(pairs)
                pairs, num_pairs = [], 0
    if num_pairs:
        yield np.hstack(pairs)
