"""Abusive vocabulary: a short built-in list, and a lexicon learned from labelled texts.

A *term* is either a whole word or a prefix followed by ``*``, a wildcard for one or more characters
that covers inflected forms.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from dewline.llm.batches import Tokens, chunk_slices, count_pairs

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron
    morons pathetic scum stupid trash ugly worthless
    abschaum arschloch dummkopf trottel versager
    abruti connard crétin imbécile ordure
    estúpido gilipollas idiota imbécil pendejo
""".split()
SECOND_PERSON = """
    you your you're yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()
STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WINDOW_WORDS = 4

# Noise floor: any word may occur in this many toxic texts by chance, e.g. in near-duplicates.
_COINCIDENCE = 2

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[$@15]\pL{2}|^(\pL[._-]){3}|aaa|eee|iii|ooo|uuu"
)
_FILLER = re.compile(r"[._-]|(?<=([aeiou]))\1{2,}")
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"


class NormalizedWords:
    """Words in a batch of texts, lowercased, stripped of outer punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        self.words = Tokens.words(texts)
        stripped = pc.utf8_rtrim(pc.utf8_lower(self.words.vocabulary), _PUNCTUATION)
        stripped = pc.utf8_ltrim(stripped, re.sub("[$@]", "", _PUNCTUATION))
        self.disguised = pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _FILLER.sub("", word.translate(_LEETSPEAK_TABLE))
            for word in stripped.filter(self.disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            stripped, self.disguised, pa.array(deobfuscated, stripped.type)
        )
        self.second_person = self.among(SECOND_PERSON)

    def among(self, word_list: list[str]) -> np.ndarray:
        """Return whether each word in the texts is in ``word_list``."""
        return np.asarray(pc.is_in(self.plain, pa.array(word_list)))[self.words.codes]

    def aimed(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is near a second-person pronoun in the same text."""
        rows = self.words.rows
        window = positions[:, None] + np.arange(
            -PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1
        )
        window = window.clip(0, len(rows) - 1)
        return (
            self.second_person[window] & (rows[window] == rows[positions, None])
        ).any(axis=1)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems at each length, null where a word is too short."""
        yield self.plain
        lengths = pc.utf8_length(self.plain)
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.plain, length, 2**31 - 1, "*")
            yield pc.if_else(pc.greater(lengths, length), stems, None)

    def mentions(self, terms: pa.Array) -> "Mentions":
        positions, term_ids = [], []
        for form in self.terms():
            ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[self.words.codes]
            positions.append(np.flatnonzero(ids >= 0))
            term_ids.append(ids[positions[-1]])
        positions = np.concatenate(positions)
        term_ids = np.concatenate(term_ids)
        keys = self.words.rows[positions] << 32 | term_ids
        pairs, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        targeted_counts = np.bincount(
            inverse[self.aimed(positions)], minlength=len(pairs)
        )
        return Mentions(pairs >> 32, pairs & 0xFFFFFFFF, counts, targeted_counts)


class Mentions(NamedTuple):
    """Term counts per text: in total (``times``) and near a second-person pronoun (``aimed``)."""

    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    aimed: np.ndarray


def select_candidate_terms(
    sample: DataFrame, max_terms: int, max_mentions: int
) -> pa.Array:
    """Select the terms most associated with ``label`` 1, within the term and mention limits."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            normalized = NormalizedWords(chunk["text"])
            labels = chunk["label"].to_numpy()
            for form in normalized.terms():
                encoded = form.dictionary_encode(null_encoding="encode")
                codes = encoded.indices.to_numpy()[normalized.words.codes]
                rows, terms, _ = count_pairs(normalized.words.rows, codes)
                toxic_counts = np.bincount(terms, labels[rows]).astype(np.int64)
                columns = [encoded.dictionary, np.bincount(terms), toxic_counts]
                yield pa.record_batch(columns, ["term", "texts", "toxic"])

    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    top_terms = (
        sample.mapInArrow(count_texts, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn("excess", col("toxic") - col("texts") * (1 + base_rate) / 2)
        .filter("term IS NOT NULL AND toxic >= 2 AND excess > 0")
        .orderBy(desc("excess"), "term")
        .limit(max_terms)
        .toArrow()
    )
    within_limit = np.cumsum(top_terms["texts"].to_numpy()) <= max_mentions
    return top_terms["term"].combine_chunks().filter(within_limit)


def compute_term_weights(
    mentions: Mentions, labels: np.ndarray, train_mask: np.ndarray, num_terms: int
) -> np.ndarray:
    """Compute two weights per term from the texts selected by ``train_mask``.

    The first is a conservative estimate of the toxic fraction of texts containing the term. The
    second is the probability that the term alone makes a text toxic, fitted as a noisy-OR model by
    expectation maximisation. It shrinks for terms that merely co-occur with toxic ones, such as the
    rare words of a heavily duplicated toxic text.
    """
    rows = mentions.row[train_mask[mentions.row]]
    terms = mentions.term[train_mask[mentions.row]]
    smoothed_counts = np.bincount(terms, minlength=num_terms) + 2.0
    rows, terms = rows[labels[rows] == 1], terms[labels[rows] == 1]
    toxic_counts = np.bincount(terms, minlength=num_terms)
    toxic_rate = np.maximum(toxic_counts - _COINCIDENCE, 0) / smoothed_counts
    p_toxic = np.where(
        toxic_counts >= _COINCIDENCE, toxic_counts / smoothed_counts / 2, 0.0
    )
    for _ in range(100):
        p_clean = 0.999 * np.exp(np.bincount(rows, np.log1p(-p_toxic[terms])))
        p_toxic = (
            np.bincount(terms, p_toxic[terms] / (1 - p_clean[rows]), num_terms)
            / smoothed_counts
        )
    return np.stack([toxic_rate, p_toxic])
