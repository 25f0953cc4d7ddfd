"""Token alignment between two tokenizers over a corpus, for distillation or vocabulary transfer.

Tokenizer A is byte-level and receives the text with a leading space. B is a SentencePiece model,
which adds that space itself. Special tokens are neither added nor recognised. The first pass
computes the document frequency of each linked token ID pair. The second realigns the documents and
looks up their link counts, which is cheaper than persisting links many times the size of the text.
Neither pass shuffles the documents.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from billwright.errors import ConfigurationError
from billwright.llm.batches import (
    expand_ranges,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
)
from billwright.llm.frames import checkpoint, pack_rows, unpack_rows
from billwright.llm.pair_counts import (
    SHARD_GROUP_BYTES,
    ShardGroup,
    PairCounts,
    aggregate_pair_counts,
)
from billwright.llm.token_groups import Alignment
from billwright.llm.tokenizing import (
    JsonTokenizer,
    PieceTokenizer,
    WordResults,
    WordCache,
    segmented_sum,
)

ALIGNMENT_METRICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_SPACE_PREFIXED_TEXT = (
    "IF({0} <> '' AND is_valid_utf8({0}), ' ' || {0}, NULL) AS text".format
)
_MAX_BUFFERED_COUNTS = 2**20


@dataclass(frozen=True)
class TokenizerPair:
    """Files for tokenizers A (``tokenizers`` JSON) and B. They are only needed on the driver."""

    byte_level_file: str
    sentence_piece_file: str

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the contents of both files to the executors."""
        paths = (self.byte_level_file, self.sentence_piece_file)
        return spark.sparkContext.broadcast([Path(path).read_bytes() for path in paths])


def count_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    shard_pairs: int = 2**16,
    lot_bytes: int = SHARD_GROUP_BYTES,
) -> PairCounts:
    """Count the documents in which each (A, B) token ID pair is linked.

    Texts are handled as in :func:`align_documents`. Every row counts as a document, including
    duplicates. Empty input yields no pairs. The number of pairs is bounded by the product of the
    two vocabulary sizes, and they are broadcast in shard groups of about ``lot_bytes`` bytes.
    """
    if min(shard_pairs, lot_bytes) < 1:
        raise ConfigurationError("shard_pairs and lot_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizers_bc = tokenizers.broadcast(docs.sparkSession)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _build_alignment_cache(tokenizers_bc, _get_linked_pairs)
        buffered_counts = []
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            buffered_counts.append(_count_documents_per_pair(cache.apply(texts)))
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_partial_counts(buffered_counts)
                buffered_counts = []
        yield from _merge_partial_counts(buffered_counts)

    partial_counts = docs.selectExpr(_SPACE_PREFIXED_TEXT("text")).mapInArrow(
        count_pairs, "pair BIGINT, count BIGINT"
    )
    return aggregate_pair_counts(checkpoint(partial_counts), shard_pairs, lot_bytes)


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts,
    *,
    lot_bytes: int = SHARD_GROUP_BYTES,
) -> DataFrame:
    """Add the token alignment of each full ``text`` and link frequency metrics from ``counts``.

    * ``groups``: the aligned token IDs in order, formatted as ``a1,a2|b1;a3|b2,b3``;
    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: the token, group and link counts;
    * ``n_best``: the number of links whose pair is the most frequent for its A token, including ties;
    * ``count_sum``: the sum of the links' pair counts. Unseen pairs count as 0.

    Null, empty or invalid UTF-8 text has no tokens, so its metrics are 0 and ``groups`` is empty.
    The same applies if either tokenizer fails to round-trip the text's bytes. Only ``text`` is
    used, so document IDs may be null or duplicated. Empty input yields an empty result. If
    ``counts`` exceeds ``lot_bytes``, the documents are scanned multiple times with the same result.
    """
    tokenizers_bc = tokenizers.broadcast(docs.sparkSession)
    packed_df = pack_rows(docs, n_best="0L", count_sum="0L")
    for pass_index, shard_group_bc in enumerate(counts.lots(lot_bytes)):
        running_totals = packed_df.select("row", "n_best", "count_sum")
        packed_df = (
            (checkpoint(running_totals) if pass_index else running_totals)
            .selectExpr("*", _SPACE_PREFIXED_TEXT("row.text"))
            .withColumn(
                "found", _alignment_metrics_column(tokenizers_bc, shard_group_bc)
            )
            .selectExpr(
                "row",
                "found.* EXCEPT (n_best, count_sum)",
                "n_best + found.n_best AS n_best",
                "count_sum + found.count_sum AS count_sum",
            )
        )
    return unpack_rows(packed_df, *ALIGNMENT_METRICS, "groups")


def _build_alignment_cache(
    tokenizers_bc: Broadcast, extract_fields: Callable[[Alignment], dict]
) -> WordCache:
    """Build a per-task cache of each word's ``garbled`` flag and ``extract_fields`` output."""
    a = JsonTokenizer(tokenizers_bc.value[0], plain_specials=True)
    b = PieceTokenizer(tokenizers_bc.value[1])

    def align_words(words: pa.Array) -> pa.Array:
        aligned = Alignment(words, (a, b))
        return pa.record_batch(
            {"garbled": aligned.garbled, **extract_fields(aligned)}
        ).to_struct_array()

    return WordCache(align_words, a.by_words and b.by_words)


def _get_linked_pairs(aligned: Alignment) -> dict:
    pairs, _, offsets = aligned.links
    return {"pairs": pa.ListArray.from_arrays(offsets.astype(np.int32), pairs)}


def _is_lossless(word_results: WordResults) -> np.ndarray:
    """Return a mask of the texts that both tokenizers round-trip byte for byte."""
    return (
        word_results.totals(
            word_results.results.field("garbled").to_numpy(zero_copy_only=False)
        )
        == 0
    )


def _count_documents_per_pair(word_results: WordResults) -> pa.RecordBatch:
    """Compute the document frequency of each linked pair in a batch of texts."""

    def deduplicate(
        text_ids: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(text_ids << 32 | values)
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return keys >> 32, keys & 2**32 - 1

    word_to_text = np.repeat(
        np.arange(len(word_results.firsts) - 1), np.diff(word_results.firsts)
    )
    valid_mask = _is_lossless(word_results)[word_to_text]
    text_ids, word_ids = deduplicate(
        word_to_text[valid_mask], word_results.numbers[valid_mask]
    )
    pair_lists = word_results.results.field("pairs")
    offsets = pair_lists.offsets.to_numpy()
    pairs = pair_lists.values.dictionary_encode()
    word_positions, pair_positions = expand_ranges(
        offsets[word_ids], np.diff(offsets)[word_ids]
    )
    _, pair_ids = deduplicate(
        text_ids[word_positions], pairs.indices.to_numpy()[pair_positions]
    )
    counts = np.bincount(pair_ids, minlength=len(pairs.dictionary))
    return pa.record_batch({"pair": pairs.dictionary, "count": counts}).filter(
        counts > 0
    )


def _merge_partial_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    totals = (
        pa.Table.from_batches(partial_counts)
        .group_by("pair", False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns(["pair", "count"]).to_batches()


def _alignment_metrics_column(
    tokenizers_bc: Broadcast, shard_group_bc: Broadcast
) -> Column:
    """Compute ``ALIGNMENT_METRICS`` and ``groups`` for ``text`` using one shard group's counts."""
    cache_holder: list[WordCache] = []

    def build_cache() -> WordCache:
        shard_group = ShardGroup(*shard_group_bc.value)
        counts, is_best = shard_group.counts()

        def compute_word_metrics(aligned: Alignment) -> dict:
            pairs, occurrences, offsets = aligned.links
            slots = shard_group.slots(pairs)
            word_id_arrays = (
                aligned.a.word_of,
                aligned.b.word_of,
                aligned.word_of_group,
            )
            sizes = [
                np.bincount(ids, minlength=aligned.words).astype(np.int32)
                for ids in word_id_arrays
            ]
            link_weights = (1, is_best[slots], counts[slots])
            sums = [
                segmented_sum(occurrences * weight, offsets) for weight in link_weights
            ]
            return dict(
                zip(ALIGNMENT_METRICS, sizes + sums, strict=True),
                groups=aligned.spelled_out(),
            )

        return _build_alignment_cache(tokenizers_bc, compute_word_metrics)

    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        if not cache_holder:
            cache_holder.append(build_cache())
        word_results = cache_holder[0].apply(texts)
        is_lossless = _is_lossless(word_results)
        metrics = {
            n: is_lossless
            * word_results.totals(word_results.results.field(n).to_numpy())
            for n in ALIGNMENT_METRICS
        }
        word_groups = word_results.results.field("groups").take(word_results.numbers)
        groups_per_text = pa.ListArray.from_arrays(
            word_results.firsts.astype(np.int32), word_groups
        )
        groups = pc.if_else(is_lossless, pc.binary_join(groups_per_text, ";"), "")
        return pa.record_batch({**metrics, "groups": groups}).to_struct_array()

    return map_texts(
        compute_text_metrics,
        f"STRUCT<{': BIGINT, '.join(ALIGNMENT_METRICS)}: BIGINT, groups: STRING>",
    )
