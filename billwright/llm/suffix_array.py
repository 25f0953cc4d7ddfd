"""Word-level suffix array over one shard of documents, used to find matching passages."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.batches import expand_ranges, split_tokens

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_MAX_PAIRS_PER_BATCH = 2**20
# A suffix's head is its first few token ids, bit-packed into one integer.
_HEAD_WORDS = 4
_HEAD_BITS = 62


class TokenizedTexts:
    """The words of a batch of texts, flattened and encoded as indices into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        cleaned = [
            text.translate(_WORD_BYTES)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        normalized = pa.array(cleaned, pa.large_binary()).view(pa.large_string())
        self.vocabulary, self.numbers, self.text_of = split_tokens(normalized)
        self.lengths = np.bincount(self.text_of, minlength=len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def fenced(self, values: np.ndarray, sentinels: np.ndarray | int) -> np.ndarray:
        """Insert a sentinel into the per-word ``values`` before each text and after the last."""
        return np.insert(values, [*self.starts, len(values)], sentinels)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in a sentinel-delimited array to text indices and word offsets."""
        text_starts = self.starts + np.arange(1, len(self.starts) + 1)
        text_idx = np.searchsorted(text_starts, positions, side="right") - 1
        return text_idx, positions - text_starts[text_idx]


class Overlap(NamedTuple):
    """Matches between a shard's documents and the query items.

    ``passages`` holds the arrays ``doc``, ``start``, ``length``, ``item`` and ``item_start``.
    ``docs`` and ``items`` list the pairs that share any passage. Both are sorted by document.
    """

    passages: dict[str, np.ndarray]
    docs: np.ndarray
    items: np.ndarray


class Windows(NamedTuple):
    """Matching windows: ascending start positions (``places``) and n-gram ids (``numbers``)."""

    places: np.ndarray
    numbers: np.ndarray

    @classmethod
    def in_order(cls, positions: np.ndarray, ngram_ids: np.ndarray) -> "Windows":
        """Build the windows, sorted by position."""
        order = np.argsort(positions)
        return cls(positions[order], ngram_ids[order])


class SuffixArray:
    """Sorted suffixes of a shard's documents. Matches never cross a document boundary."""

    def __init__(self, words: TokenizedTexts):
        self.words = words
        sentinels = len(words.vocabulary) + np.arange(len(words.lengths) + 1)
        self.tokens = words.fenced(words.numbers, sentinels)
        self.order = sort_suffixes(self.tokens)
        self.word_bits = max(1, int(self.tokens.max()).bit_length())
        self.head_words = min(_HEAD_WORDS, _HEAD_BITS // self.word_bits)
        self.heads = self._heads(self.tokens, self.order, self.head_words)

    def overlap(self, items: TokenizedTexts, window_size: int) -> Overlap:
        """Find the maximal passages shared by the shard and the items.

        A passage spans at least ``window_size`` words or a whole item. If several items contain
        it, only one is reported. Suffixes with the same prefix share a range, which is read once,
        so the cost scales with the number of positions on each side, not their cross product.
        """
        vocab_map = (
            pc.index_in(items.vocabulary, self.words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        query = items.fenced(vocab_map[items.numbers], -1)
        widths = items.fenced(np.minimum(items.lengths, window_size)[items.text_of], 0)

        matches = [np.empty((3, 0), np.int64)]
        pairs = [np.empty(0, np.int64)]
        for width in np.unique(widths[widths > 0]):
            suffixes, first, end = self._ranges(
                query, np.flatnonzero(widths == width), width
            )
            if len(suffixes):
                starts, unique_idx, item_ngrams = np.unique(
                    first, return_index=True, return_inverse=True
                )
                doc_ngrams, ranks = expand_ranges(starts, (end - first)[unique_idx])
                doc_windows = Windows.in_order(self.order[ranks], doc_ngrams)
                item_windows = Windows.in_order(suffixes, item_ngrams)
                run_lengths, item_positions = _find_longest_matches(
                    doc_windows, item_windows
                )
                ends = doc_windows.places + run_lengths + width - 1
                matches.append(np.stack([doc_windows.places, ends, item_positions]))
                pairs += _iter_overlapping_pairs(
                    self.words, doc_windows, items, item_windows
                )

        spans = np.hstack(matches)
        spans = spans[:, np.lexsort((-spans[1], spans[0]))]
        pos, end, item_pos = spans[
            :, np.diff(np.maximum.accumulate(spans[1]), prepend=0) > 0
        ]
        (doc, start), (item, item_start) = self.words.locate(pos), items.locate(
            item_pos
        )
        passages = dict(
            doc=doc, start=start, length=end - pos, item=item, item_start=item_start
        )
        return Overlap(passages, *np.divmod(np.unique(np.concatenate(pairs)), 2**32))

    def _ranges(
        self, query: np.ndarray, suffixes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query suffixes whose first ``width`` words match, and their ``order`` ranges.

        A binary search over the heads eliminates most candidates. The remaining ranges are
        narrowed one word at a time, so a suffix is dropped as soon as it stops matching.
        """
        prefix_len = min(int(width), self.head_words)
        shift = self.word_bits * (self.head_words - prefix_len)
        heads = self._heads(query, suffixes, prefix_len)
        # Search in sorted order for CPU cache locality.
        sort_idx = np.argsort(heads)[np.count_nonzero(heads < 0) :]
        suffixes, heads = suffixes[sort_idx], heads[sort_idx]
        first, end = (
            np.searchsorted(self.heads, head << shift) for head in (heads, heads + 1)
        )
        for depth in range(prefix_len, width):
            has_match = first < end
            suffixes = suffixes[has_match]
            first = first[has_match]
            end = end[has_match]
            words = query[suffixes + depth]
            first = self._bisect(first, end, depth, words)
            end = self._bisect(first, end, depth, words + 1)
        has_match = first < end
        return suffixes[has_match], first[has_match], end[has_match]

    def _heads(
        self, tokens: np.ndarray, positions: np.ndarray, words: int
    ) -> np.ndarray:
        """Pack ``words`` tokens from each position into one integer, negative if any token is."""
        heads = np.zeros(len(positions), np.int64)
        for depth in range(words):
            heads = heads << self.word_bits | tokens.take(
                positions + depth, mode="clip"
            )
        return heads

    def _bisect(
        self, first: np.ndarray, end: np.ndarray, depth: int, words: np.ndarray
    ) -> np.ndarray:
        """Find each word's lower bound in its range of ``order``, comparing tokens at ``depth``."""
        low, high = first.copy(), end.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[mid] + depth] < words[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last token must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are
    still tied, by the rank of the suffix that follows their common prefix.
    """
    size = len(tokens)
    counts = np.bincount(tokens)
    rank = (np.cumsum(counts) - counts)[tokens]
    order = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.diff(keys, prepend=-1, append=-1) != 0
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_len *= 2
    return order


def _find_longest_matches(
    doc_windows: Windows, item_windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and item position of the longest match starting at each document window.

    Length is counted in consecutive windows. Runs of 1, 2, 4, ... windows are ranked by prefix
    doubling. A run's best match is one of its two neighbouring item runs in rank order, and the
    ranks at each level give the length of their longest common prefix (LCP).
    """
    positions, ngram_ids = map(
        np.concatenate, zip(doc_windows, item_windows, strict=True)
    )
    is_run_start = np.diff(positions, prepend=positions[0]) != 1
    is_run_start[len(doc_windows.places)] = True
    slots = np.arange(len(positions)) + np.cumsum(is_run_start)
    # Separate non-adjacent windows with a unique sentinel so that no match spans the gap.
    size = slots[-1] + 2
    ranks = [size + np.arange(size)]
    ranks[0][slots] = ngram_ids
    doc_slots, item_slots = np.split(slots, [len(doc_windows.places)])
    while np.isin(ranks[-1][doc_slots], ranks[-1][item_slots]).any():
        next_ranks = ranks[-1].take(
            np.arange(size) + 2 ** (len(ranks) - 1), mode="clip"
        )
        ranks.append(
            np.unique(ranks[-1] * 2 * size + next_ranks, return_inverse=True)[1]
        )

    item_order = np.argsort(ranks[-1][item_slots], kind="stable")
    insert_idx = np.searchsorted(
        ranks[-1][item_slots][item_order], ranks[-1][doc_slots]
    )
    neighbours = item_order.take(np.stack([insert_idx - 1, insert_idx]), mode="clip")
    lcp = np.zeros(neighbours.shape, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += 2**level * (rank[doc_slots + lcp] == rank[item_slots[neighbours] + lcp])
    best_match = np.where(lcp[0] >= lcp[1], *neighbours)
    return lcp.max(axis=0), item_windows.places[best_match]


def _iter_overlapping_pairs(
    docs: TokenizedTexts,
    doc_windows: Windows,
    items: TokenizedTexts,
    item_windows: Windows,
) -> list:
    """Return bounded batches of the (document, item) pairs that share a window, as packed keys."""
    (item_ngrams, item), (doc, doc_ngrams) = (
        np.divmod(np.unique(high * 2**32 + low), 2**32)
        for high, low in [
            (item_windows.numbers, items.locate(item_windows.places)[0]),
            (docs.locate(doc_windows.places)[0], doc_windows.numbers),
        ]
    )
    starts = np.searchsorted(item_ngrams, doc_ngrams)
    counts = np.bincount(item_ngrams)[doc_ngrams]
    batches = []
    splits = np.flatnonzero(np.diff(np.cumsum(counts) // _MAX_PAIRS_PER_BATCH)) + 1
    for batch_idx in np.split(np.arange(len(doc)), splits):
        doc_rows, item_rows = expand_ranges(starts[batch_idx], counts[batch_idx])
        batches.append(np.unique(doc[batch_idx][doc_rows] * 2**32 + item[item_rows]))
    return batches
