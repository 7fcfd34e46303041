"""Cached statistics per day partition, so maintenance can skip scanning unchanged partitions."""

import json
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dewline.sources.table import Part, Table


class DayPartitionCache:
    """Persistent cache of one value per day partition, namespaced by ``topic``.

    An entry is invalidated whenever the partition's files change.
    """

    def __init__(self, table: Table, topic: str):
        self._folder = table.folder
        self._shelf = f"notes/{topic}"
        versions = [
            int(name) for name in self._folder.entries(self._shelf) if name.isdigit()
        ]
        self._number = max(versions, default=0)
        text = (
            self._folder.read_text(f"{self._shelf}/{self._number}")
            if versions
            else "{}"
        )
        self._values = json.loads(text)

    def get(self, part: Part) -> int | None:
        return self._values.get(_partition_cache_key(part))

    def save(self, values: Mapping[Part, int]) -> None:
        """Replace all cache entries, writing a new version if they changed."""
        entries = {_partition_cache_key(part): value for part, value in values.items()}
        if entries != self._values:
            self._number, self._values = self._number + 1, entries
            self._folder.publish_text(
                f"{self._shelf}/{self._number}", json.dumps(entries)
            )


def count_rows(table: Table, weight: str | None = None) -> int:
    """Return a day-partitioned table's row count, or the sum of its ``weight`` column.

    Only partitions without a valid cache entry are scanned.
    """
    cache = DayPartitionCache(table, weight or "rows")
    parts = table.parts()
    uncached = [part for part in parts if cache.get(part) is None]
    agg_expr = F.sum(weight) if weight else count("*")
    counts = (
        dict(table.read(uncached).groupBy("day").agg(agg_expr).collect())
        if uncached
        else {}
    )
    totals = {part: cache.get(part) or counts.get(part.day, 0) for part in parts}
    cache.save(totals)
    return sum(totals.values())


def _partition_cache_key(part: Part) -> str:
    return f"{part.day}/{sha256(' '.join(part.files).encode()).hexdigest()[:16]}"
