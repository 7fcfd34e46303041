"""Secret detection and redaction using known patterns and statistical randomness tests.

The tests are weak evidence for short tokens, which are hard to distinguish from identifiers. A
separate p-value threshold is therefore fitted on the whole corpus for each encoding and length
bucket, to control the false discovery rate within that stratum.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline, lit, make_valid_utf8
from xxhash import xxh64_digest

from dewline.llm.batches import annotate
from dewline.llm.randomness import infer_encoding, randomness_p_value

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
# Candidate p-value thresholds. Only random tokens are assumed to reach the highest one.
P_VALUE_THRESHOLDS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.25)

_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
_TOKEN_PART = re.compile(r"[A-Za-z0-9]{20,}")
_SPANS_SCHEMA = """array<struct<
    kind: string, start: long, end: long, match_start: long, encoding: string, p_value: double>>"""

Stratum = tuple[str, int]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int
    encoding: str | None = None
    p_value: float | None = None

    @property
    def stratum(self) -> Stratum:
        """The encoding and length bucket, with two buckets per doubling of length."""
        return self.encoding, int(2 * math.log2(self.end - self.start))


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``: spans with a ``kind`` and code point offsets ``[start, end)``.

    ``kind`` is a key of ``SECRET_PATTERNS``, or ``random`` for spans that also have an ``encoding``
    and ``p_value``. Spans of different kinds may overlap; they are sorted by start, then by kind in
    the order above. Null and empty texts have no spans, duplicate rows are preserved, and an
    existing ``secrets`` column is replaced. The corpus is scanned twice and is not shuffled.

    ``start`` is the offset of the secret itself and ``match_start`` is the offset of the full
    match. They differ only for assignments, where the match starts at the variable name.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate)
    return annotate(
        docs,
        f"secrets {_SPANS_SCHEMA}",
        lambda texts: [(spans,) for spans in _find_secret_spans(texts, thresholds)],
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``placeholder``.

    Overlapping spans share one placeholder. Texts without secrets (including nulls) and all other
    columns are unchanged.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate)

    def redact(texts: pa.Array) -> list[tuple]:
        text_spans = zip(
            texts.to_pylist(), _find_secret_spans(texts, thresholds), strict=True
        )
        return [
            (_redact_spans(text, spans, placeholder) if spans else text,)
            for text, spans in text_spans
        ]

    valid_text = make_valid_utf8(col("text"))
    return annotate(docs, "text string", redact, [valid_text]).select(
        *(col(f"`{name.replace('`', '``')}`") for name in docs.columns)
    )


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, float]:
    """Return each stratum's lowest threshold that is estimated to meet ``false_discovery_rate``.

    Tokens are deduplicated first; otherwise a widely leaked key would push the threshold above its
    own p-value. Only digests are shuffled, and only counts per stratum and threshold are collected
    to the driver (a few thousand rows at most).
    """

    def extract_candidates(texts: pa.Array) -> list[tuple]:
        candidates = [([],) for _ in range(len(texts))]
        for row, span, token in _find_random_tokens(texts):
            candidates[row][0].append(
                (*span.stratum, span.p_value, xxh64_digest(token.encode()))
            )
        return candidates

    schema = "tokens array<struct<encoding: string, band: int, p_value: double, digest: binary>>"
    counts_df = (
        annotate(docs.select("text"), schema, extract_candidates)
        .select(inline("tokens"))
        .distinct()
        .withColumn("mark", explode(lit(list(P_VALUE_THRESHOLDS))))
        .filter("p_value >= mark")
        .groupBy("encoding", "band", "mark")
        .count()
    )
    pass_counts = defaultdict(lambda: dict.fromkeys(P_VALUE_THRESHOLDS, 0))
    for encoding, length_bucket, threshold, count in counts_df.collect():
        pass_counts[encoding, length_bucket][threshold] = count
    return {
        key: select_threshold(counts, false_discovery_rate)
        for key, counts in pass_counts.items()
    }


def select_threshold(
    pass_counts: Mapping[float, int], false_discovery_rate: float
) -> float:
    """Select a p-value threshold, given the number of tokens at or above each candidate.

    Random tokens have uniformly distributed p-values, so the count at the highest threshold gives
    an estimate of their total (Storey, 2002), with a margin for sampling error. Any excess at a
    lower threshold is treated as false positives.
    """
    highest = P_VALUE_THRESHOLDS[-1]
    estimated_random = (pass_counts[highest] + math.sqrt(pass_counts[highest]) + 3) / (
        1 - highest
    )
    return next(
        threshold
        for threshold in P_VALUE_THRESHOLDS
        if estimated_random * (1 - threshold)
        >= pass_counts[threshold] * (1 - false_discovery_rate)
    )


def _find_secret_spans(
    texts: pa.Array, thresholds: Mapping[Stratum, float]
) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                spans[row].append(
                    Span(kind, *match.span(match.lastindex), match.start())
                )
    for row, span, _ in _find_random_tokens(texts):
        if span.p_value >= thresholds.get(span.stratum, P_VALUE_THRESHOLDS[0]):
            spans[row].append(span)
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)``, prefiltering in Arrow so Python only scans the few matching texts."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _find_random_tokens(texts: pa.Array) -> Iterator[tuple[int, Span, str]]:
    """Yield ``(row, span, token)`` for tokens that meet the lowest p-value threshold.

    If a token fails, its alphanumeric parts are tested instead, which catches prefixed keys.
    """
    for row, token in _iter_matches(texts, _TOKEN):
        if span := _span_if_random(token):
            yield row, span, token[0]
        elif not token[0].isalnum():
            parts = _TOKEN_PART.finditer(token.string, *token.span())
            yield from (
                (row, span, part[0])
                for part in parts
                if (span := _span_if_random(part))
            )


def _span_if_random(match: re.Match) -> Span | None:
    token = match[0]
    is_word = token.isalpha() and (token[1:].islower() or token.isupper())
    if is_word or token.isdigit() or not (encoding := infer_encoding(token)):
        return None
    p_value = randomness_p_value(token, encoding)
    span = Span(RANDOM, *match.span(), match.start(), encoding, p_value)
    return span if p_value >= P_VALUE_THRESHOLDS[0] else None


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*segments, text[position:]])
