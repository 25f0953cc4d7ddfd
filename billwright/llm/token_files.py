"""Store a corpus as one packed stream of token ids and read back arbitrary ranges.

A token folder contains two Parquet tables. ``segments`` holds the stream, a few megabytes per row:
the little-endian 64-bit ``words`` of :mod:`billwright.llm.simple8b` with their ``block_offsets``
and ``escapes``, plus the ``doc_ids`` and ``lengths`` of the segment's documents. Each task writes
one ``part`` of the stream, and ``offset`` is a segment's start within that part. ``parts`` records
where each part starts. It is written last, so its presence marks the folder as complete.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import MissingInputError
from billwright.functions.columns import aliased_columns
from billwright.llm import simple8b
from billwright.llm.batches import limit_arrow_batch_size, iter_text_slices
from billwright.llm.tokenizing import JsonTokenizer, WordCache
from billwright.operators.joins import get_shuffle_partitions, source_bytes
from billwright.sources import files

# The flattened token ids of a batch of documents, and the token count of each document.
Sequences = tuple[np.ndarray, np.ndarray]

_SEGMENT_SCHEMA = """
    offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, words BINARY,
    block_offsets ARRAY<BIGINT>, escapes ARRAY<BIGINT>
"""
# Rows are large, so flush row groups based on size alone. ``words`` is already compressed.
_WRITE_OPTIONS = {
    "compression": "none",
    "maxRecordsPerFile": 256,
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.statistics.truncate.length": 16,
}
# Target on-disk input size per task, large enough for a good word cache hit rate.
_PART_BYTES = 32 * 2**20


def write_texts(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    plain_specials: bool = False,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new token folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. As in
    that library, special token strings are encoded as special tokens, unless ``plain_specials``
    is set.

    Documents are sorted by ``doc_id`` ascending, nulls first, with ties broken by a hash of the
    text. Duplicate rows are kept. A null or empty text yields only ``end_id``, and invalid UTF-8
    is replaced with U+FFFD. A text is never split across segments. Other columns are ignored, and
    an empty input produces a folder with no documents.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Sequences]]:
        tokenizer = JsonTokenizer(tokenizer_bc.value, plain_specials)
        cache = WordCache(tokenizer.encode, tokenizer.by_words)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["content"]):
                encoded = cache.apply(texts)
                lengths = encoded.totals(
                    pc.list_value_length(encoded.results).to_numpy()
                )
                ids = (
                    encoded.results.take(encoded.numbers)
                    .flatten()
                    .to_numpy()
                    .astype(np.int64)
                )
                terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield doc_ids[: len(texts)], (terminated_ids, lengths + 1)
                doc_ids = doc_ids[len(texts) :]

    _write(docs, "make_valid_utf8(text)", tokenize, folder)


def write_ids(sequences: DataFrame, folder: str) -> None:
    """Write pre-tokenized ``ids`` arrays to a new token folder, sorted as in :func:`write_texts`.

    Any 64-bit integer can be stored, such as a negative label that masks the loss. Null arrays are
    treated as empty, and null elements are dropped.
    """

    def flatten(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Sequences]]:
        for batch in batches:
            ids = batch["content"]
            yield batch["doc_id"], (
                ids.flatten().to_numpy(),
                ids.value_lengths().to_numpy(),
            )

    content_expr = "coalesce(CAST(array_compact(ids) AS ARRAY<BIGINT>), array())"
    _write(sequences, content_expr, flatten, folder)


def read_tokens(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    stop: int = 2**62,
    *,
    dtype: str | None = None,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token folder.

    The ``start`` column is the document's token offset in the stream. Only documents starting in
    ``[start, stop)`` are returned, and only their blocks are decoded. ``ids`` is an array, or its
    raw bytes if a NumPy ``dtype`` such as ``"<u2"`` is given. An id that does not fit ``dtype``
    raises an error.
    """
    if not files.exists(spark, f"{folder}/parts/_SUCCESS"):
        raise MissingInputError(f"there is no complete token folder at {folder}")
    limit_arrow_batch_size(spark)
    in_range = f"first < {stop:d} AND first + n_tokens >= {start:d}"
    parts = (
        spark.read.parquet(f"{folder}/parts").filter(in_range).select("part", "first")
    )
    min_part, max_part = parts.selectExpr(
        "coalesce(min(part), 0)", "coalesce(max(part), -1)"
    ).first()
    segments = (
        spark.read.schema(f"{_SEGMENT_SCHEMA}, part INT")
        .parquet(f"{folder}/segments")
        .filter(f"part BETWEEN {min_part} AND {max_part}")
        .join(F.broadcast(parts), "part")
        .withColumn("first", F.expr("first + offset"))
        .filter(in_range)
    )

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            yield from _decode_documents(segment, start, stop, dtype)

    ids_type = "BINARY" if dtype else "ARRAY<BIGINT>"
    return segments.mapInArrow(
        decode_segments, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    )


def _write(
    df: DataFrame,
    content_expr: str,
    to_ids: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[pa.Array, Sequences]]],
    folder: str,
) -> None:
    """Range-partition and sort ``df``, convert its content with ``to_ids``, and write the ids."""
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(source_bytes(df) / _PART_BYTES)
    )

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, (ids, lengths) in to_ids(batches):
            yield _encode_segment(offset, doc_ids, ids, lengths)
            offset += len(ids)

    # The last two keys let a skewed doc_id, or even a heavily duplicated row, span partitions.
    sort_keys = ["doc_id", "digest", "origin"]
    (
        df.select(*aliased_columns(doc_id="BIGINT(doc_id)", content=content_expr))
        .select(
            "*",
            *aliased_columns(digest="xxhash64(content)", origin="spark_partition_id()"),
        )
        .repartitionByRange(min(n_partitions, get_shuffle_partitions(df)), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "content")
        .mapInArrow(encode_segments, _SEGMENT_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**_WRITE_OPTIONS)
        .parquet(f"{folder}/segments")
    )
    # There is only one row per task, so the unpartitioned window and readers' broadcast are small.
    (
        spark.read.schema("part INT, n_tokens BIGINT")
        .parquet(f"{folder}/segments")
        .groupBy("part")
        .agg(*aliased_columns(n_tokens="sum(n_tokens)"))
        .select(
            "*", *aliased_columns(first="sum(n_tokens) OVER (ORDER BY part) - n_tokens")
        )
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(f"{folder}/parts")
    )


def _encode_segment(
    offset: int, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], pa.array(values, pa.int64()))

    packed = simple8b.encode(ids)
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": wrap_in_list(doc_ids),
            "lengths": wrap_in_list(lengths),
            "words": [packed.words.astype("<u8").tobytes()],
            "block_offsets": wrap_in_list(packed.block_offsets),
            "escapes": wrap_in_list(packed.escapes),
        }
    )


def _decode_documents(
    segment: pa.StructScalar, start: int, stop: int, dtype: str | None
) -> Iterator[pa.RecordBatch]:
    """Decode the documents in a segment whose stream offset is in ``[start, stop)``."""
    lengths, block_offsets, escapes = (
        segment[name].values.to_numpy()
        for name in ("lengths", "block_offsets", "escapes")
    )
    segment_start = segment["first"].as_py()
    offsets = np.append(0, np.cumsum(lengths))
    low, high = np.searchsorted(segment_start + offsets[:-1], [start, stop])
    if low >= high:
        return
    words = np.frombuffer(segment["words"].as_py(), "<u8")
    offsets = offsets[low : high + 1]
    ids = simple8b.decode(
        simple8b.PackedBlocks(words, block_offsets, escapes), offsets[0], offsets[-1]
    )
    yield pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values[low:high],
            "start": segment_start + offsets[:-1],
            "n_tokens": lengths[low:high],
            "ids": _build_id_column(
                ids, (offsets - offsets[0]).astype(np.int32), dtype
            ),
        }
    )


def _build_id_column(
    ids: np.ndarray, offsets: np.ndarray, dtype: str | None
) -> pa.Array:
    if dtype is None:
        return pa.ListArray.from_arrays(offsets, ids)
    cast_ids = ids.astype(dtype)
    if not np.array_equal(cast_ids, ids):
        raise ValueError(
            f"the id {ids[cast_ids != ids][0]} does not fit the type {dtype}"
        )
    buffers = [None, pa.py_buffer(offsets * cast_ids.itemsize), pa.py_buffer(cast_ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
