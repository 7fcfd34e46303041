"""Find each set's maximum-overlap match without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from dewline.functions.sql_text import distinct_set_fingerprint
from dewline.operators.ordered import Ordering, total
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize, materialize_with_count

_INITIAL_BATCH_SIZE = 16
_BATCH_GROWTH_FACTOR = 4


class OverlapSearch:
    """Overlap search on distinct ``(owner, member)`` rows. ``compared`` counts shuffled pairs."""

    def __init__(self, memberships: DataFrame):
        self.compared = 0
        members = materialize(
            memberships.groupBy("member")
            .count()
            .withColumn("number", monotonically_increasing_id())
        )
        indexed = memberships.join(members, "member").select("owner", "count", "number")
        # With members sorted rarest first, ``left`` is the suffix length including this member.
        ordering = Ordering.fit(indexed, ["owner"], "-count", "number")
        self._entries = materialize(
            ordering.running(indexed, left=total("1")).select("owner", "number", "left")
        )
        self._bitmaps = materialize(
            self._entries.groupBy("owner", expr("number DIV 64 AS word")).agg(
                expr("bit_or(shiftleft(1L, int(number % 64))) AS bits")
            )
        )

    def with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``overlap``, the intersection size, to distinct ``(owner, other)`` rows."""
        return (
            pairs.join(self._bitmaps, "owner", "left")
            .join(
                self._bitmaps.toDF("other", "word", "other_bits"),
                ["other", "word"],
                "left",
            )
            .groupBy(*pairs.columns)
            .agg(expr("coalesce(sum(bit_count(bits & other_bits)), 0) AS overlap"))
        )

    def best_partners(self) -> DataFrame:
        """Return each owner's best match as ``(owner, other, overlap)``, if it has any overlap.

        Ties go to the smallest ``other``. Candidates are processed in ascending order in growing
        batches, so a later candidate must exceed the current best overlap. Two exact bounds prune
        those that cannot:

        - Prefix filter: at their rarest shared member, both sets' suffixes must be longer than the
          best overlap. An owner whose whole set is matched therefore drops out of the search.
        - Signature filter: each of the owner's bits missing from the candidate's 64-bit signature
          implies a member that is not shared.
        """
        candidates, candidate_count = self._candidates()
        signatures = self._bitmaps.groupBy("owner").agg(
            expr("bit_or(bits) AS signature"), expr("sum(bit_count(bits)) AS size")
        )
        entries = materialize(lookup_join(self._entries, signatures, "owner"))
        best_matches = signatures.selectExpr("owner", "owner AS other", "0L AS overlap")
        start, end = 0, _INITIAL_BATCH_SIZE
        while start < candidate_count:
            active_entries = entries.join(best_matches.drop("other"), "owner").filter(
                "left > overlap"
            )
            candidate_batch = (
                candidates.filter(f"rank > {start} AND rank <= {end}")
                .join(entries, "owner")
                .selectExpr(
                    "owner AS other", "number", "left AS room", "signature AS offered"
                )
            )
            pairs, pair_count = materialize_with_count(
                lookup_join(active_entries, candidate_batch, "number", "inner")
                .filter("least(room, size - bit_count(signature & ~offered)) > overlap")
                .filter("other != owner")
                .select("owner", "other")
                .distinct()
            )
            best_matches = materialize(
                best_matches.union(self.with_overlap(pairs))
                .groupBy("owner")
                .agg(
                    expr("min_by(other, struct(-overlap, other)) AS other"),
                    expr("max(overlap) AS overlap"),
                )
            )
            self.compared += pair_count
            start, end = end, end * _BATCH_GROWTH_FACTOR
        return best_matches.filter("overlap > 0")

    def _candidates(self) -> tuple[DataFrame, int]:
        """Return the two smallest owners of each distinct set, with ``rank``, and the row count."""
        row_number = F.row_number().over(Window.partitionBy("content").orderBy("owner"))
        owners = materialize(
            self._entries.groupBy("owner")
            .agg(expr(f"{distinct_set_fingerprint('number')} AS content"))
            .withColumn("nth", row_number)
            .filter("nth <= 2")
            .orderBy("owner")
            .selectExpr("owner", "0 AS everyone", "monotonically_increasing_id() AS id")
        )
        ranked = Ordering.fit(owners, ["everyone"], "id").running(
            owners, rank=total("1")
        )
        return materialize_with_count(ranked.select("owner", "rank"))
