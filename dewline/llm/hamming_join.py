"""Exact self-join of fingerprints by Hamming distance, using a single vantage-point tree.

The top of the tree is fitted to a bounded sample, and its leaves define the shards. Each
fingerprint is indexed in one home shard (as a *resident*) and queries other shards that overlap its
search radius (as a *visitor*). Each task builds the subtree over a shard's indexed fingerprints and
streams the queries through it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.llm import vantage
from dewline.llm.selection import hash_sample

SHARD_SIZE = 1_000_000
MAX_SAMPLE = 1_000_000

_SAMPLE_PER_SHARD = 32
_MAX_BUFFERED_BATCHES = 32


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return one ``(a, b)`` row per pair of fingerprints within ``max_distance``.

    The ``fingerprint`` values must be distinct. With ``spanning``, dense clusters are not expanded
    into all pairs: far fewer edges are returned, with the same connected components. A sample of at
    most ``MAX_SAMPLE`` values is used only to balance the shards and does not affect the result.
    """
    values = fingerprints.select("fingerprint")
    sc = values.sparkSession.sparkContext
    total = values.count()
    min_shards = min(4 * sc.defaultParallelism, total // vantage.LEAF_SIZE)
    num_shards = max(1, min_shards, math.ceil(total / shard_size))
    sample = hash_sample(
        values, "fingerprint", min(num_shards * _SAMPLE_PER_SHARD, MAX_SAMPLE), total
    )
    width = vantage.field_width(total)
    routing_tree = vantage.build_tree(
        _unsigned_fingerprints(sample.toArrow()), _SAMPLE_PER_SHARD, width
    )
    join = sc.broadcast(_HammingJoin(routing_tree, width, max_distance, spanning))
    return (
        values.mapInArrow(
            lambda batches: join.value.route(batches),
            "shard int, visitor boolean, fingerprint long, slack byte",
        )
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard", "visitor", "fingerprint")
        .mapInArrow(lambda batches: join.value.link(batches), "a long, b long")
    )


@dataclass(frozen=True)
class _HammingJoin:
    top: vantage.Fork | vantage.Leaf
    width: int
    reach: int
    spanning: bool

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _unsigned_fingerprints(batch)
            home_shards = np.empty(len(points), np.int32)
            for leaf, rows, _ in vantage.search_tree(self.top, points, 0):
                home_shards[rows] = leaf.number
            routes = [
                (np.full(len(rows), leaf.number, np.int32), rows, slack)
                for leaf, rows, slack in vantage.search_tree(
                    self.top, points, self.reach
                )
            ]
            shard, rows, slack = map(np.concatenate, zip(*routes, strict=True))
            home = home_shards[rows]
            # Each pair of shards needs querying in only one direction. Parity balances the load.
            keep_mask = (home == shard) | ((home < shard) == ((home + shard) % 2 == 0))
            columns = [shard, home != shard, points[rows].view(np.int64), slack]
            names = ["shard", "visitor", "fingerprint", "slack"]
            yield pa.record_batch(columns, names).filter(keep_mask)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges for each shard in a sorted partition.

        Every shard contains part of the sample, so it always has rows to index, and these sort
        before its query rows.
        """
        for (_, is_query), group in groupby(
            _split_batches_by_shard(batches), itemgetter(0)
        ):
            parts = (part for _, part in group)
            if not is_query:
                shard = _Shard(
                    self, _unsigned_fingerprints(pa.Table.from_batches(parts))
                )
                yield from shard.link_residents()
                continue
            for block in batched(parts, _MAX_BUFFERED_BATCHES):
                yield from shard.link_visitors(pa.Table.from_batches(block))


class _Shard:
    """Search index for one shard. ``roots`` holds each fingerprint's union-find representative."""

    def __init__(self, join: _HammingJoin, points: np.ndarray):
        self.join, self.residents = join, points
        leaf, _, _ = next(vantage.search_tree(join.top, points[:1], 0))
        self.tree = vantage.build_tree(points, vantage.LEAF_SIZE, join.width, leaf.free)
        self.roots = np.arange(len(points))

    def link_residents(self) -> Iterator[pa.RecordBatch]:
        slack = np.full(len(self.residents), self.join.reach, np.int8)
        for pairs in self._search(self.residents, slack):
            a, b = pairs[:, pairs[0] < pairs[1]]
            if self.join.spanning:
                self._unite(a, b)
            else:
                yield _build_edge_batch(self.residents[a], self.residents[b])
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        yield _build_edge_batch(
            self.residents[non_roots], self.residents[self.roots[non_roots]]
        )

    def link_visitors(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        queries = _unsigned_fingerprints(rows)
        for query_idx, match_idx in self._search(queries, rows["slack"].to_numpy()):
            pairs = np.unique(query_idx << 32 | self.roots[match_idx])
            yield _build_edge_batch(
                queries[pairs >> 32], self.residents[pairs & 0xFFFFFFFF]
            )

    def _search(self, queries: np.ndarray, slack: np.ndarray) -> Iterator[np.ndarray]:
        return vantage.search(
            self.tree, self.residents, queries, self.join.reach, slack
        )

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while (disjoint := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[disjoint]]
            b = self.roots[b[disjoint]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into slices that each have a single ``(shard, visitor)`` key."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["visitor"])
        starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield divmod(keys[start], 2), batch[start:end]


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])
