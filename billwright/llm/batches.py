"""Helpers for vectorized text processing in Spark tasks, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES``, unless the session already sets a byte limit.

    By default a batch holds tens of megabytes of text, and an executor keeps several off-heap
    copies of it. The setting is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, first replacing invalid UTF-8 with U+FFFD."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so Spark doesn't run it for both a filter and the projection.
    return apply_kernel.asNondeterministic()(F.make_valid_utf8("text"))


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of each element's range index and value."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace.

    Returns the token dictionary, plus the dictionary index and source row index of each token.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    non_empty = token_ids != pc.index(tokens.dictionary, "").as_py()
    return (
        tokens.dictionary,
        token_ids[non_empty],
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )
