"""SentencePiece encoding and decoding of a corpus, using the ``tokenizers`` library.

If no piece spans two words, each distinct word in a chunk is tokenized once and the texts are
reassembled with Arrow. This is several times faster than encoding each text separately.
"""

import os
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from dewline.llm.batches import annotate
from dewline.llm.piece_model import CONTROL, MARKER, PieceModel

MAX_MODEL_BYTES = 64 << 20

_CHUNK_BYTES = 8 << 20
_WORDS_PER_CALL = 8192
_IDS = pa.list_(pa.int32())


def encode(
    docs: DataFrame, model_path: str, verify: bool = False, threads: int = 2
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without control ids. Null or empty text has no tokens.

    ``verify`` also adds ``parity`` (whether the ``sentencepiece`` library returns the same ids for
    every word) and ``round_trip`` (whether the ids decode to the original text). Text containing
    the marker U+2581 does not round-trip, because the marker decodes to a space.

    Duplicate rows are preserved, and existing columns with the same names are overwritten. Each
    Python worker uses ``threads`` threads; the thread count is fixed on the worker's first call.
    """
    get_codec = _broadcast_codec(docs, model_path, threads)
    fields = (
        "token_ids array<int>, n_tokens long"
        + verify * ", parity boolean, round_trip boolean"
    )
    return annotate(
        docs,
        fields,
        lambda texts: get_codec().encode(texts, verify),
        chunk_size=_CHUNK_BYTES,
    )


def decode(df: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``. A null or empty list decodes to an empty string.

    Control ids are skipped. Null or out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 bytes to U+FFFD.
    """
    get_codec = _broadcast_codec(df, model_path, threads)
    ids = [coalesce(col("token_ids").try_cast("array<int>"), array())]
    return annotate(
        df, "text string", lambda id_lists: {"text": get_codec().decode(id_lists)}, ids
    )


def _broadcast_codec(
    df: DataFrame, model_path: str, threads: int
) -> Callable[[], "Codec"]:
    """Read and broadcast the model with Spark, so any Spark-supported file system can be used."""
    spark = df.sparkSession
    files = spark.read.format("binaryFile").load(str(model_path))
    model_rows = (
        files.filter(col("length") <= MAX_MODEL_BYTES).select("content").take(2)
    )
    if len(model_rows) != 1:
        raise ValueError(
            f"{model_path} is not one file of at most {MAX_MODEL_BYTES} bytes"
        )
    content = bytes(model_rows[0].content)
    PieceModel.parse(content)
    broadcast_model = spark.sparkContext.broadcast(content)
    return lambda: _worker_codec(broadcast_model.value, threads)


@lru_cache(maxsize=2)
def _worker_codec(content: bytes, threads: int) -> "Codec":
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    return Codec(content)


class Codec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._content = content
        self._model = model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._by_words = model.splits_at_spaces
        self._opens_word = np.array(
            [piece.text.startswith(MARKER) for piece in model.pieces]
        )
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])

    def encode(self, texts: pa.Array, verify: bool) -> dict:
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        chunks, matches = [], []
        for start in range(0, len(dict_encoded.dictionary), _WORDS_PER_CALL):
            batch = dict_encoded.dictionary[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(pa.array(ids, _IDS))
            if verify:
                matches += map(
                    list.__eq__, ids, self._original.encode(batch, num_threads=1)
                )
        word_ids = pa.concat_arrays(chunks).take(dict_encoded.indices)
        id_lists = pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )
        result = {"token_ids": id_lists, "n_tokens": pc.list_value_length(id_lists)}
        if verify:
            word_parity = np.array(matches)[dict_encoded.indices.to_numpy()]
            result["parity"] = np.logical_and.reduceat(word_parity, text_offsets[:-1])
            result["round_trip"] = pc.equal(self.decode(id_lists), texts)
        return result

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._is_control)), ids, self._model.unknown_id
        )
        bounds = np.append(0, np.cumsum(pc.list_value_length(id_lists).to_numpy()))
        control_idx = np.flatnonzero(self._is_control[ids])
        ids = np.delete(ids, control_idx)
        bounds = bounds - np.searchsorted(control_idx, bounds)
        word_offsets, text_offsets = _merge_edges(
            bounds, np.flatnonzero(self._opens_word[ids])
        )
        dict_encoded = _zero_copy_slices(
            pa.binary(), ids, word_offsets
        ).dictionary_encode()
        _, offsets, values = dict_encoded.dictionary.buffers()
        distinct_words = pa.ListArray.from_arrays(
            np.frombuffer(offsets, np.int32, len(dict_encoded.dictionary) + 1)
            // ids.itemsize,
            np.frombuffer(values, np.int32),
        )
        chunks = []
        for start in range(0, len(distinct_words), _WORDS_PER_CALL):
            batch = distinct_words[start : start + _WORDS_PER_CALL]
            chunks.append(
                pa.array(self._tokenizer.decode_batch(_as_lists(batch)), pa.string())
            )
        words = pa.concat_arrays(chunks).take(dict_encoded.indices)
        texts = pc.binary_join(pa.ListArray.from_arrays(text_offsets, words), "")
        if not self._model.dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words (at least one per text) and each text's offset into the word array.

        Splits only on a single space between two words; the dummy prefix restores that space.
        """
        if not self._by_words:
            return texts, np.arange(len(texts) + 1)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_space = np.append(data == ord(" "), False)
        is_separator = is_space.copy()
        is_separator[1:-1] &= (
            ~is_space[:-2] & ~is_space[2:] & (data[:-1] != MARKER.encode()[-1])
        )
        is_separator[bounds] = is_separator[bounds - 1] = False
        splits = np.flatnonzero(is_separator)
        word_offsets, text_offsets = _merge_edges(
            bounds - np.searchsorted(splits, bounds), splits - np.arange(len(splits))
        )
        return (
            _zero_copy_slices(pa.string(), data[~is_separator[:-1]], word_offsets),
            text_offsets,
        )


def _merge_edges(
    bounds: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays and return the result with the indices of ``bounds`` in it."""
    insert_idx = np.searchsorted(splits, bounds)
    return np.insert(splits, insert_idx, bounds), insert_idx + np.arange(len(bounds))


def _zero_copy_slices(
    data_type: pa.DataType, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the bytes of ``values`` between consecutive offsets, without copying."""
    buffers = (
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    )
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _as_lists(list_array: pa.ListArray) -> list[list[int]]:
    """Convert to Python lists without ``to_pylist``, which is slow for many short lists."""
    values = list_array.flatten().to_numpy().tolist()
    ends = np.cumsum(pc.list_value_length(list_array).to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends, strict=False)]
