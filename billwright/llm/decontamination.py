"""Detect benchmark passages in training documents and drop contaminated documents.

The corpus is never shuffled. Each task splits its documents into shards, builds a suffix array over
each shard and looks up every suffix of every benchmark item in it, as in Lee et al., "Deduplicating
Training Data Makes Language Models Better" (2022).
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.llm.batches import SLICE_BYTES, to_list_array, map_texts
from billwright.llm.frames import checkpoint, pack_rows, unpack_rows
from billwright.llm.suffix_array import SuffixArray, TokenizedTexts

# Number of words covered by the passages, which are sorted by start and may overlap.
_COVERED_WORDS = """
    aggregate(
        passages,
        struct(0L AS words, 0L AS reach),
        (seen, p) -> struct(
            seen.words + greatest(p.start + p.length - greatest(p.start, seen.reach), 0) AS words,
            greatest(seen.reach, p.start + p.length) AS reach
        )
    ).words
"""


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    benchmark_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its exact matches to benchmark items (``item_id``, ``text``).

    Words are runs of digits, letters a-z in either case and non-ASCII characters. A passage matches
    if it has at least ``window`` words or spans an entire item. The added columns are:

    * ``n_words`` and ``n_hit``: the word count and the number of words inside any passage.
    * ``passages``: sorted ``start``, ``length``, ``item_id`` and ``item_start`` of each maximal
      match, in words with 0-based offsets. If several items contain a passage, only one is
      reported, so there are never more passages than words, even for highly repetitive input.
    * ``longest_match``: the length of the longest passage, or 0 if there is none.
    * ``item_ids``: the sorted ids of all items that share a passage with the document.

    About ``benchmark_bytes`` of items are broadcast at a time. A larger benchmark takes several
    passes over the corpus. The result is the same, except that each pass adds its own ``passages``.

    A null text has no words, and an item without words matches nothing. Items are deduplicated, and
    a null ``item_id`` is treated as a regular id. Matching depends only on the text, so null or
    duplicate document ids have no effect. A document larger than a shard is searched without being
    split. An empty benchmark yields no matches, and an empty corpus yields an empty result.
    """
    matches_df = _search_documents(
        docs_df, benchmark_df, window, shard_bytes, benchmark_bytes
    ).selectExpr(
        "* EXCEPT (item_ids)",
        f"{_COVERED_WORDS} AS n_hit",
        "coalesce(array_max(passages.length), 0) AS longest_match",
        "array_sort(array_distinct(item_ids)) AS item_ids",
    )
    return unpack_rows(
        matches_df, "n_words", "n_hit", "passages", "longest_match", "item_ids"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    benchmark_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return the unmodified rows for which :func:`find_benchmark_passages` finds no match."""
    matches_df = _search_documents(
        docs_df, benchmark_df, window, shard_bytes, benchmark_bytes
    )
    return unpack_rows(matches_df.filter("size(passages) = 0"))


def _search_documents(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
    benchmark_bytes: int,
) -> DataFrame:
    """Return the packed documents with ``n_words``, ``passages`` and ``item_ids``."""
    if min(window, shard_bytes, benchmark_bytes) < 1:
        raise ConfigurationError(
            "window, shard_bytes and benchmark_bytes must be positive"
        )
    id_type = benchmark_df.selectExpr("item_id").dtypes[0][1]
    packed_df = pack_rows(docs_df, passages="array()", item_ids="array()")
    for pass_index, items in enumerate(
        _partition_benchmark(benchmark_df, benchmark_bytes)
    ):
        search_column = _build_search_column(
            docs_df.sparkSession, items, id_type, window, shard_bytes
        )
        packed_df = (
            (checkpoint(packed_df) if pass_index else packed_df)
            .select("row", "passages", "item_ids", "row.text")
            .withColumn("found", search_column)
            .selectExpr(
                "row",
                "found.n_words",
                "sort_array(concat(passages, found.passages)) AS passages",
                "concat(item_ids, found.item_ids) AS item_ids",
            )
        )
    return packed_df


def _partition_benchmark(
    benchmark_df: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of about ``partition_bytes``."""
    items_df = checkpoint(
        benchmark_df.selectExpr("item_id", "make_valid_utf8(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    num_partitions = ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / partition_bytes
    )
    for partition_id in range(num_partitions):
        yield items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_partitions}) = {partition_id}"
        ).toArrow()


def _build_search_column(
    spark: SparkSession, items: pa.Table, id_type: str, window: int, shard_bytes: int
) -> Column:
    item_ids, item_texts = (column.combine_chunks() for column in items.columns)
    items_broadcast = spark.sparkContext.broadcast((item_ids, item_texts))
    tokenized_items_cache: list[TokenizedTexts] = []

    def search_shard(texts: pa.Array) -> pa.Array:
        ids, benchmark_texts = items_broadcast.value
        if not tokenized_items_cache:
            tokenized_items_cache.append(TokenizedTexts(benchmark_texts))
        tokenized_docs = TokenizedTexts(texts)
        matches, doc_indices, item_indices = SuffixArray(tokenized_docs).overlap(
            tokenized_items_cache[0], window
        )
        passages = pa.StructArray.from_arrays(
            [
                matches["start"],
                matches["length"],
                ids.take(matches["item"]),
                matches["item_start"],
            ],
            ["start", "length", "item_id", "item_start"],
        )
        columns = {
            "n_words": tokenized_docs.lengths,
            "passages": to_list_array(passages, matches["doc"], len(texts)),
            "item_ids": to_list_array(ids.take(item_indices), doc_indices, len(texts)),
        }
        return pa.record_batch(columns).to_struct_array()

    passage_type = (
        f"STRUCT<start: BIGINT, length: BIGINT, item_id: {id_type}, item_start: BIGINT>"
    )
    return_type = f"STRUCT<n_words: BIGINT, passages: ARRAY<{passage_type}>, item_ids: ARRAY<{id_type}>>"
    return map_texts(search_shard, return_type, shard_bytes)
