"""Detect each file's licence from its own notices or the nearest licence file up the tree.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors, using only built-in
Spark functions. Term weights come from the templates alone, so each file is matched independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from dewline.llm.license_templates import builtin_templates
from dewline.operators.relational import lookup_join, with_computed_once
from dewline.sources.scratch import materialize, materialize_with_count

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_.](?!(py|js|ts|go|rs|java|[ch])$).*)?$"
)
# Sentences containing one of these keywords may be part of a licence notice.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permi[st]|distribut|warrant|released under|public domain"
MAX_BROADCAST_WEIGHTS = 1_000_000

_SENTENCE_END = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
_MAX_GAP = 3


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Return the effective ``license`` and its source for each ``(doc_id, path, text)`` row.

    ``own_license`` and ``similarity`` describe the file's match with the highest support, and
    ``all_licenses`` lists every match. ``origin`` is ``license_file``, ``notice``, ``inherited``
    (from the file at ``license_path``), or null if no licence applies. ``templates`` must have
    ``license`` and ``text`` columns.

    A licence file that matches no template propagates ``NOASSERTION``, overriding those in parent
    directories. If a directory has several, the best match is used, with ties going to the licence
    that sorts first. Null or empty texts have no notice, and files with a null path neither inherit
    nor propagate a licence. Duplicate rows are preserved, and other columns are ignored.
    """
    templates = (
        builtin_templates(files.sparkSession) if templates is None else templates
    )
    parts = array_remove(array_remove(split("path", "/"), ""), ".")
    parsed_files = files.select(
        struct("doc_id", "path", xxhash64("text").alias("content")).alias("file"),
        F.slice(parts, 1, greatest(size(parts) - 1, lit(0))).alias("directory"),
        coalesce(try_element_at(parts, lit(-1)).rlike(LICENSE_FILE), lit(False)).alias(
            "governs"
        ),
        "text",
    )
    scanned = materialize(_with_passages(parsed_files))
    passages = scanned.select("file", explode("passages").alias("text")).withColumn(
        "key", unhex(sha2("text", 256))
    )
    matches = match_passages(
        passages.select("key", "text").distinct(), templates, min_similarity
    )
    file_licenses = (
        lookup_join(passages.drop("text"), matches, "key", "inner")
        .groupBy("file")
        .agg(
            expr("min(struct(-support, license, similarity)) AS own"),
            expr("array_sort(collect_set(license)) AS all_licenses"),
        )
    )
    matched = materialize(lookup_join(scanned.drop("passages"), file_licenses, "file"))
    origin = """CASE WHEN governs THEN 'license_file' WHEN own IS NOT NULL THEN 'notice'
                     WHEN above IS NOT NULL THEN 'inherited' END"""
    return lookup_join(
        matched, _resolve_inherited_licenses(matched), "directory"
    ).selectExpr(
        "file.doc_id",
        "file.path",
        f"coalesce(own.license, if(governs, '{UNRECOGNISED}', above.license)) AS license",
        f"{origin} AS origin",
        "if(governs OR own IS NOT NULL, file.path, above.path) AS license_path",
        "own.license AS own_license",
        "own.similarity",
        "coalesce(all_licenses, array()) AS all_licenses",
    )


def match_passages(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Match each ``(key, text)`` row to its most similar template.

    Returns ``(key, license, similarity, support)``. ``support`` also grows with template length, so
    a quoted grant clause outranks a short boilerplate phrase in the same file. Template weights are
    broadcast if there are at most ``MAX_BROADCAST_WEIGHTS``.
    """
    unique_templates, num_templates = materialize_with_count(
        templates.select("license", "text")
        .dropna()
        .distinct()
        .select(
            struct("license", xxhash64("text").alias("variant")).alias("key"), "text"
        )
    )
    idf = 1 + log((1 + num_templates) / (1 + coalesce("count", lit(0))))
    doc_freq = _term_frequencies(unique_templates).groupBy("term").count()
    weights, num_weights = materialize_with_count(
        _term_frequencies(unique_templates)
        .join(doc_freq, "term")
        .withColumn("weight", col("tf") * idf)
        .withColumn("norm", _norm())
        .selectExpr(
            "key AS template",
            "term",
            "count",
            "weight / norm AS unit",
            "norm AS length",
        )
    )
    maybe_broadcast = (
        broadcast if num_weights <= MAX_BROADCAST_WEIGHTS else lambda df: df
    )
    return (
        _term_frequencies(passages)
        .join(
            maybe_broadcast(weights.select("term", "count").distinct()), "term", "left"
        )
        .withColumn("weight", col("tf") * idf)
        .withColumn("norm", _norm())
        .join(maybe_broadcast(weights.drop("count")), "term")
        .groupBy("key", "template", "length")
        .agg(expr("round(sum(weight / norm * unit), 9) AS similarity"))
        .filter(col("similarity") >= min_similarity)
        .selectExpr("*", "template.license", "round(similarity * length, 6) AS support")
        .groupBy("key")
        .agg(expr("min(struct(-similarity, license, similarity, support)) AS best"))
        .select("key", "best.license", "best.similarity", "best.support")
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Replace ``text`` with candidate licence ``passages`` extracted from anywhere in the file.

    Candidates are each sentence with a licence keyword, each run of such sentences separated by
    short gaps (e.g. a header), and the full text of a licence file.
    """
    text = col("text")
    sentences = when(
        text.rlike(LICENSE_KEYWORD_PATTERN), split(text, _SENTENCE_END)
    ).otherwise(array())
    match_indices = transform(
        "sentences",
        lambda sentence, i: when(sentence.rlike(LICENSE_KEYWORD_PATTERN), i),
    )
    annotated = with_computed_once(
        with_computed_once(files, "sentences", sentences),
        "cues",
        array_compact(match_indices),
    )
    starts = (
        f"filter(cues, (at, i) -> coalesce(at - get(cues, i - 1) > {_MAX_GAP}, true))"
    )
    ends = (
        f"filter(cues, (at, i) -> coalesce(get(cues, i + 1) - at > {_MAX_GAP}, true))"
    )
    join_run = "(a, z) -> array_join(slice(sentences, a + 1, z - a + 1), ' ')"
    passages = f"""concat(transform(cues, at -> sentences[at]), zip_with({starts}, {ends}, {join_run}),
                          if(governs AND text IS NOT NULL, array(text), array()))"""
    return annotated.selectExpr(
        "file", "directory", "governs", f"array_distinct({passages}) passages"
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Return ``(key, term, tf)`` for words and version numbers, normalising ``v2.0`` to ``2``."""
    lowercased = replace(lower("text"), lit("licence"), lit("license"))
    normalized = regexp_replace(lowercased, r"v(?=\d)|(?<=\d)\.0\b", " ")
    terms = regexp_extract_all(normalized, lit(r"\p{L}+|\d+(\.\d+)?"), 0)
    return (
        texts.select("key", explode(terms).alias("term"))
        .groupBy("key", "term")
        .agg(expr("1 + ln(count(*)) AS tf"))
    )


def _norm() -> Column:
    return sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("key")))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest licence file in each ``directory`` or its ancestors, as ``above``."""
    directory_licenses = (
        files.filter("governs")
        .selectExpr(
            "*", "file.path", f"coalesce(own.license, '{UNRECOGNISED}') AS license"
        )
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr("min(struct(-coalesce(own.similarity, 0), license, path)) AS above"))
    )
    ancestors = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directory_ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", f"explode({ancestors}) AS ancestor")
    )
    return (
        lookup_join(directory_ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(expr("max_by(above, size(ancestor)) AS above"))
    )
