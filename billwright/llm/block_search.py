"""Exact top-k search by integer inner product, using block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Each dimension maps to two terms, one for positive and one for negative query weights, so
that the upper bounds also hold for signed vectors.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns, quoted
from billwright.llm.frames import checkpoint, with_global_rank
from billwright.operators.joins import lookup_join, get_shuffle_partitions
from billwright.operators.relational import get_top_k_per_key
from billwright.sources.schemas import create_literal_df

_HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# Segments searched per query in the first round. The count grows geometrically in later rounds.
_FIRST_ROUND_SEGMENTS = 4
_ROUND_GROWTH_FACTOR = 16
_MAX_BOUNDS_PER_BATCH = 2**18
_NO_THRESHOLD = -(2**63)
# A vector's top four terms by descending magnitude. Similar vectors tend to share them.
_LEADING_TERMS = """
    slice(
        sort_array(transform(vector, (x, n) -> struct(-abs(double(x)), IF(x < 0, ~n, n) AS term))),
        1, 4
    ).term
"""


def quantize(
    rows: DataFrame, scale: int, *, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with components ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """
    return (
        rows.selectExpr(
            f"CAST({quoted(id_column)} AS BIGINT) AS vec_id",
            f"CAST({quoted(column)} AS ARRAY<DOUBLE>) AS given",
        )
        .filter(
            "vec_id IS NOT NULL AND forall(given, x -> abs(x) < double('Infinity'))"
        )
        .groupBy("vec_id")
        .agg(
            *aliased_columns(vector=f"max(transform(given, x -> floor({scale:d} * x)))")
        )
    )


def build_index(
    vectors_df: DataFrame, block_size: int = 16, segment_blocks: int = 1024
) -> DataFrame:
    """Build a block-max index from the output of :func:`quantize`, with one row per block.

    Vectors are sorted by their largest-magnitude terms. This clusters similar vectors regardless of
    id, which keeps block bounds tight. The ordering does not affect search results.

    Each block stores its forward index ``entries`` and the per-dimension ``highs`` and ``lows``.
    ``segment_blocks`` consecutive blocks form a ``segment``; a task loads one segment at a time.
    The index can be stored as Parquet.
    """
    if min(block_size, segment_blocks) < 1:
        raise ConfigurationError("block_size and segment_blocks must be positive")
    bound_expr = """
        aggregate(entries.vector, entries[0].vector,
                  (so_far, next) -> zip_with(so_far, next, (a, b) -> {}(nvl(a, 0), nvl(b, 0))))
    """.format
    return checkpoint(
        with_global_rank(
            vectors_df.select(
                "vec_id", "vector", *aliased_columns(terms=_LEADING_TERMS)
            ),
            "terms",
            "vec_id",
        )
        .groupBy(*aliased_columns(block=f"rank DIV {block_size:d}"))
        .agg(
            *aliased_columns(entries="sort_array(collect_list(struct(vec_id, vector)))")
        )
        .select(
            "entries",
            *aliased_columns(
                segment=f"block DIV {segment_blocks:d}",
                highs=bound_expr("greatest"),
                lows=bound_expr("least"),
            ),
        )
    )


def top_k(
    index: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    batch_queries: int = 4096,
    directory_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each query from :func:`quantize`.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    If there are fewer than ``k`` candidates, all are returned; if either input is empty, so is the
    result. Shorter vectors are zero-padded. Scores that may overflow 64 bits raise an error.

    Segments are also pruned, using term maxima broadcast in chunks of ``directory_bytes``. Each
    query searches segments by descending upper bound over a few rounds of increasing size, and its
    k-th score becomes the threshold for the next round. A query is never routed to a segment whose
    bound is below that threshold, and a segment is replicated only once per ``batch_queries``
    queries routed to it.
    """
    if min(k, batch_queries, directory_bytes) < 1:
        raise ConfigurationError(
            "k, batch_queries and directory_bytes must be positive"
        )
    queries_df = checkpoint(queries_df.select("vec_id", "vector"))
    top_k_df = create_literal_df(index.sparkSession, [], f"{_HIT_SCHEMA}, rank INT")
    for directory_broadcast, rank_slice in _iter_search_rounds(index, directory_bytes):
        thresholds_df = top_k_df.filter(f"rank = {k:d}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        routed_df = _route_queries_to_segments(
            queries_df.join(thresholds_df.hint("merge"), "vec_id", "left"),
            directory_broadcast,
            rank_slice,
        )
        hits_df = _search_segments(
            index, checkpoint(routed_df), k, skip_own_id, batch_queries
        )
        candidates_df = hits_df.union(top_k_df.drop("rank"))
        top_k_df = checkpoint(
            get_top_k_per_key(
                candidates_df, ["query_id"], ["-score", "vec_id"], k, "rank"
            )
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class Segment:
    """In-memory arrays for one segment, built for a given query dimension and maximum L1 norm."""

    def __init__(self, blocks: pa.Table, dimensions: int, max_query_norm: float):
        self.term_maxima = _term_maxima(blocks, dimensions, max_query_norm)
        self.number_type = self.term_maxima.dtype

        entries = pc.list_flatten(blocks["entries"]).combine_chunks()
        block_sizes = pc.list_value_length(blocks["entries"]).to_numpy()
        self.filled = np.arange(block_sizes.max()) < block_sizes[:, None]
        self.ids = np.zeros(self.filled.shape, np.int64)
        self.ids[self.filled] = entries.field("vec_id").to_numpy()
        self.forward = np.zeros((*self.filled.shape, dimensions), self.number_type)
        self.forward[self.filled] = _to_matrix(entries.field("vector"), dimensions)
        self.blocks_scored = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        skip: int | None,
        threshold: int = _NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` entries, by descending score.

        Excludes the entry with id ``skip`` and entries that score below ``threshold``.
        """
        query = query.astype(self.number_type)
        bounds = self.term_maxima @ np.maximum(np.concatenate([query, -query]), 0)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, self.number_type)
        block_order = np.lexsort((self.ids[:, 0], -bounds))
        for blocks in _iter_growing_batches(
            block_order[: np.count_nonzero(bounds >= threshold)]
        ):
            if len(ids) == k:
                may_win_tie = (bounds[blocks] == scores[-1]) & (
                    self.ids[blocks, 0] < ids[-1]
                )
                blocks = blocks[(bounds[blocks] > scores[-1]) | may_win_tie]
                if not len(blocks):
                    break
            self.blocks_scored += len(blocks)
            candidate_ids = self.ids[blocks].ravel()
            candidate_scores = (
                self.forward[blocks].reshape(len(candidate_ids), len(query)) @ query
            )
            is_eligible = self.filled[blocks].ravel() & (candidate_scores >= threshold)
            if skip is not None:
                is_eligible &= candidate_ids != skip
            if len(ids) == k:
                is_eligible &= candidate_scores >= scores[-1]
            ids = np.append(ids, candidate_ids[is_eligible])
            scores = np.append(scores, candidate_scores[is_eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores.astype(np.int64)


def _iter_search_rounds(
    index: DataFrame, directory_bytes: int
) -> Iterator[tuple[Broadcast, slice]]:
    """Yield each broadcast chunk of segment bounds with growing slices of the ranks to search."""
    schema = "segment BIGINT, highs ARRAY<BIGINT>, lows ARRAY<BIGINT>"
    bounds_by_segment = index.select("segment", "highs", "lows").groupBy("segment")
    directory_df = checkpoint(
        bounds_by_segment.applyInArrow(_compute_segment_bounds, schema)
    )
    (total_bytes,) = directory_df.selectExpr(
        "coalesce(sum(16L * size(highs) + 16), 0)"
    ).first()
    num_chunks = ceil(total_bytes / directory_bytes)
    for chunk_id in range(num_chunks):
        segments = directory_df.filter(f"segment % {num_chunks} = {chunk_id}").toArrow()
        directory_broadcast = index.sparkSession.sparkContext.broadcast(segments)
        start, stop = 0, _FIRST_ROUND_SEGMENTS
        while start < len(segments):
            yield directory_broadcast, slice(start, stop)
            start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _compute_segment_bounds(blocks: pa.Table) -> pa.Table:
    highs, lows = (
        _to_matrix(blocks[name], _max_vector_length(blocks[name]))
        for name in ("highs", "lows")
    )
    bounds = {"highs": [highs.max(axis=0)], "lows": [lows.min(axis=0)]}
    return pa.table({"segment": blocks["segment"][:1], **bounds})


def _route_queries_to_segments(
    queries_df: DataFrame, directory_broadcast: Broadcast, rank_slice: slice
) -> DataFrame:
    """Pair each query with every ``segment`` in ``rank_slice`` whose bound meets its threshold."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = directory_broadcast.value
        chunk_size = max(_MAX_BOUNDS_PER_BATCH // len(segments), 1)
        for batch in filter(len, batches):
            vectors = _to_matrix(batch["vector"], _max_vector_length(batch["vector"]))
            maxima = _term_maxima(segments, vectors.shape[1], _max_l1_norm(vectors))
            weights = np.maximum(np.hstack([vectors, -vectors]), 0).astype(maxima.dtype)
            thresholds = batch["floor"].fill_null(_NO_THRESHOLD).to_numpy()
            for row_indices in np.split(
                np.arange(len(batch)), range(chunk_size, len(batch), chunk_size)
            ):
                bounds = weights[row_indices] @ maxima.T
                candidate_segments = np.argsort(-bounds, axis=1, kind="stable")[
                    :, rank_slice
                ]
                query_indices, rank_indices = np.nonzero(
                    np.take_along_axis(bounds, candidate_segments, 1)
                    >= thresholds[row_indices, None]
                )
                segment_ids = pa.array(
                    segments["segment"].to_numpy()[
                        candidate_segments[query_indices, rank_indices]
                    ]
                )
                yield batch.take(row_indices[query_indices]).append_column(
                    "segment", segment_ids
                )

    return queries_df.mapInArrow(
        route_batches, queries_df.schema.toNullable().add("segment", "long")
    )


def _search_segments(
    index: DataFrame, visits: DataFrame, k: int, skip_own_id: bool, batch_queries: int
) -> DataFrame:
    """Return the top hits per query-segment pair, cogrouping each query batch with its segment."""
    batch_count_columns = aliased_columns(batches=f"ceil(count(*) / {batch_queries:d})")
    batch_counts_df = checkpoint(visits.groupBy("segment").agg(*batch_count_columns))

    def group_by_batch_and_segment(rows: DataFrame, batch_expr: str) -> GroupedData:
        batched_df = lookup_join(rows, batch_counts_df, ["segment"]).select(
            *rows.columns, *aliased_columns(batch=batch_expr)
        )
        repartitioned_df = batched_df.repartition(
            get_shuffle_partitions(rows), "batch", "segment"
        )
        return repartitioned_df.groupBy("batch", "segment")

    grouped_queries = group_by_batch_and_segment(
        visits, "pmod(xxhash64(vec_id), batches)"
    )
    grouped_blocks = group_by_batch_and_segment(
        index, "explode(sequence(0L, batches - 1))"
    )
    return grouped_queries.cogroup(grouped_blocks).applyInArrow(
        lambda batch, segment: _search_segment(batch, segment, k, skip_own_id),
        _HIT_SCHEMA,
    )


def _search_segment(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not queries.num_rows or not blocks.num_rows:
        return _HIT_ARROW_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["floor"].fill_null(_NO_THRESHOLD).to_pylist()
    vectors = _to_matrix(queries["vector"], _max_vector_length(queries["vector"]))
    segment = Segment(blocks, vectors.shape[1], _max_l1_norm(vectors))
    ids, scores = zip(
        *(
            segment.search(vector, k, query_id if skip_own_id else None, threshold)
            for query_id, vector, threshold in zip(
                query_ids, vectors, thresholds, strict=True
            )
        ),
        strict=True,
    )
    hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [hit_query_ids, np.concatenate(ids), np.concatenate(scores)], _HIT_ARROW_SCHEMA
    )


def _iter_growing_batches(blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks in batches of 1, 4, 16 and so on, to limit the number of NumPy calls."""
    start, batch_size = 0, 1
    while start < len(blocks):
        yield blocks[start : start + batch_size]
        start = start + batch_size
        batch_size = 4 * batch_size


def _term_maxima(
    bounds: pa.Table, dimensions: int, max_query_norm: float
) -> np.ndarray:
    """Return the term maxima per block or segment, in a dtype that keeps score bounds exact."""
    highs, lows = (_to_matrix(bounds[name], dimensions) for name in ("highs", "lows"))
    max_magnitude = max(1.0, float(highs.max(initial=0)), -float(lows.min(initial=0)))
    return np.hstack([highs, -lows]).astype(
        _select_exact_dtype(max_magnitude * max_query_norm)
    )


def _max_l1_norm(vectors: np.ndarray) -> float:
    return np.abs(vectors.astype(float)).sum(axis=1).max()


def _max_vector_length(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that holds sums up to ``max_score`` without rounding error."""
    for dtype, bits in ((np.float32, 24), (np.float64, 52), (np.int64, 63)):
        if max_score < 2**bits:
            return dtype
    raise OverflowError(
        "the inner products may exceed 64 bits; quantize with a smaller scale"
    )
