"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dewline.operators.relational import with_computed_once
from dewline.session import configure

CHUNK_SIZE = 2 << 20
BATCH_BYTES = 7 << 20


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply ``configure`` and cap the byte size of the Arrow batches sent to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return configure(spark)


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def annotate(
    docs: DataFrame,
    fields: str,
    compute: Callable[..., Mapping | Sequence[tuple]],
    inputs: Sequence[Column] = (),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns declared in the DDL string ``fields`` using an Arrow UDF, without a shuffle.

    ``compute`` receives a chunk of each column in ``inputs`` (default: the text) as Arrow arrays.
    It returns either one tuple per row or a mapping of field name to array. No other columns are
    sent from the JVM to Python.
    """
    schema = StructType.fromDDL(fields)
    row_type = to_arrow_type(schema)

    def to_struct_array(result) -> pa.Array:
        if not isinstance(result, Mapping):
            return pa.array(result, row_type)
        columns = [pa.array(result[field.name]).cast(field.type) for field in row_type]
        return pa.StructArray.from_arrays(columns, fields=list(row_type))

    @arrow_udf(schema)
    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(compute(*(column[row_slice] for column in columns)))
            for row_slice in chunk_slices(columns[0], chunk_size)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks or [to_struct_array([])])

    temp_col = f"computed_{uuid.uuid4().hex}"
    annotated = with_computed_once(
        docs, temp_col, compute_batch(*(inputs or [sanitize_text()]))
    )
    return annotated.drop(*schema.names).select("*", f"{temp_col}.*").drop(temp_col)


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes or list elements each, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_non_empty(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten lists in order, dropping empty strings, and return ``(row_indices, values)``."""
    values = lists.flatten()
    non_empty = pc.greater(pc.binary_length(values), 0)
    return pc.list_parent_indices(lists).filter(non_empty).to_numpy(), values.filter(
        non_empty
    )


class Tokens:
    """Words or lines of a text batch, dictionary-encoded to process each distinct token once."""

    def __init__(self, lists: pa.ListArray):
        self.rows, tokens = flatten_non_empty(lists)
        encoded = tokens.dictionary_encode()
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.vocabulary: pa.Array = encoded.dictionary
        self.per_text = np.bincount(self.rows, minlength=len(lists))

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        return cls(pc.ascii_split_whitespace(texts))

    def rate(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's (optionally weighted) count in ``rows`` divided by its token count."""
        return np.bincount(rows, weights, len(self.per_text)) / np.maximum(
            self.per_text, 1
        )

    def mean(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Average ``values`` (one per vocabulary entry) over each text's tokens; 0 if no tokens."""
        return self.rate(self.rows, np.asarray(values, float)[self.codes])

    def matches(self, pattern: str) -> np.ndarray:
        """Return the mean number of regex matches per token for each text."""
        return self.mean(pc.count_substring_regex(self.vocabulary, pattern))


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, code) pairs and their counts. Codes must fit in 32 bits."""
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
