"""Detect benchmark contamination with a prefix-filtered set similarity join in native Spark SQL.

Each benchmark item is split into sliding *windows* of words, and each window is represented as a
set of shingles with their offsets. If ``needed`` of a window's ``n`` shingles occur in a document,
at least one must be among its ``n - needed + 1`` rarest, called its *prefix* (Chaudhuri, Ganti and
Kaushik, 2006). Only prefixes are joined, so common phrases shared by many windows and documents do
not generate candidate pairs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    translate,
    when,
)

from dewline.llm.selection import select_by_key, text_key
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SCREEN_CELL_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find benchmark passages in each document.

    Returns one row per input row with ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the
    matched ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``window_words`` forms a single
    window. A window matches a document passage of the same length if at least ``min_containment``
    of its shingles appear at the same offsets; 1 requires an exact match. Spans are merged,
    end-exclusive ranges of word positions.

    Null text has no words, and items without words never match. Items with a null id count toward
    hits but are omitted from ``item_ids``. Duplicate items count once. Texts with a shared or null
    ``doc_id`` are evaluated independently. The corpus is scanned once, and only the context around
    benchmark shingles is shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    item_windows = materialize(_item_windows(benchmark, window_words))
    shingles = materialize(
        _window_shingles(item_windows, shingle_words, min_containment)
    )
    scanned = materialize(_find_candidate_shingles(docs, shingles, window_words))
    candidates = scanned.filter("context IS NOT NULL")
    matches = materialize(
        _verified(candidates, _select_prefix_shingles(shingles, candidates))
    )
    matched_items = (
        matches.select("doc", "window_id")
        .distinct()
        .join(item_windows.select("window_id", "item_id"), "window_id")
        .groupBy("doc")
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )
    hits = _merge_hit_spans(matches).join(matched_items, "doc")
    return lookup_join(scanned.filter("opens_text"), hits, "doc").selectExpr(
        "doc.doc_id",
        "doc AS text_key",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit, preserving all input columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    return select_by_key(docs, contaminated, listed=False)


def _words() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD), 0).alias("words")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    last_start = f"greatest(size(words) - {window_words} + 1, 1)"
    return (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(1, {last_start})) AS start")
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS window")
        .selectExpr("*", "unhex(sha2(array_join(window, ' '), 256)) AS window_id")
    )


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per distinct window and ``offset``, with its ``width``-word shingle hash."""
    return (
        item_windows.select("window_id", "window")
        .distinct()
        .selectExpr("*", f"least(size(window), {shingle_words}) AS width")
        .selectExpr("*", "size(window) - width + 1 AS n_shingles")
        .selectExpr("*", f"ceil(n_shingles * {containment}BD) AS needed")
        .selectExpr("*", "explode(sequence(0, n_shingles - 1)) AS offset")
        .selectExpr("*", "xxhash64(width, slice(window, offset + 1, width)) AS shingle")
    )


def _find_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return each candidate shingle with its ``context``, and an ``opens_text`` row per document.

    Benchmark shingles are broadcast as a bitmap of at most 2 ** 22 64-bit cells, regardless of
    benchmark size. False positives are dropped by the later join on ``shingle``.
    """
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]
    cell = shiftrightunsigned("shingle", 64 - _SCREEN_CELL_BITS)
    bit = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = shingles.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))

    def hash_shingle(width: int) -> str:
        return f"xxhash64({width}, {', '.join(f'get(words, at + {i})' for i in range(width))})"

    margin = window_words - widths[-1]
    context = f"slice(words, context_start + 1, {margin + window_words})"
    return (
        docs.select(text_key().alias("doc"), _words())
        .selectExpr("*", "posexplode_outer(words) AS (at, word)")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(hash_shingle, widths))})) AS (nth, shingle)",
        )
        .join(
            broadcast(bitmap),
            (cell == col("cell")) & (bit.bitwiseAND(col("bits")) != 0),
            "left",
        )
        .selectExpr("*", "coalesce(at, 0) = 0 AND nth = 0 AS opens_text")
        .filter("opens_text OR cell IS NOT NULL")
        .selectExpr(
            "*",
            f"greatest(at - {margin}, 0) AS context_start",
            "size(words) AS n_words",
        )
        .selectExpr("*", f"if(cell IS NOT NULL, {context}, NULL) AS context")
        .select(
            "doc", "n_words", "opens_text", "at", "shingle", "context_start", "context"
        )
    )


def _select_prefix_shingles(shingles: DataFrame, sightings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, dropping any that never occur."""
    frequency_window = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        lookup_join(shingles, sightings.groupBy("shingle").count(), "shingle")
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank <= n_shingles - needed + 1 AND count IS NOT NULL")
    )


def _verified(sightings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return the matches as ``(doc, window_id, start, end)``.

    The shared shingle determines how the window aligns with the document.
    """
    aligned_shingles = (
        "filter(sequence(1, n_shingles),"
        " i -> slice(window, i, width) = slice(context, start - context_start + i, width))"
    )
    return (
        lookup_join(sightings, prefixes, "shingle", "inner")
        .selectExpr("*", "at - offset AS start", "at - offset + size(window) AS end")
        .filter("size(window) <= n_words")
        .filter(
            f"if(start >= context_start AND end <= n_words, size({aligned_shingles}), 0) >= needed"
        )
        .select("doc", "window_id", "start", "end")
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and count the matched words per document.

    Matches are deduplicated first so that duplicate documents do not inflate a window partition.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc", "start", "end")
        .distinct()
        .withColumn("opens_span", col("start") > prev_max_end)
        .withColumn("span", count_if("opens_span").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("array_sort(collect_list(struct(start, end))) AS spans"),
        )
    )
