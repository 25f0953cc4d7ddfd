"""Align two tokenizations, A and B, of the same bytes.

Token boundaries shared by A and B split the tokens into groups. Every A token is linked to every B
token in its group. An id pair is packed into one integer, with A's id in the high bits.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.batches import to_list_array, expand_ranges
from billwright.llm.tokenizing import JsonTokenizer, PieceTokenizer

ID_BITS = 32
ID_MASK = 2**ID_BITS - 1


class Links(NamedTuple):
    """Linked id pairs and their counts. Word ``n`` has entries ``offsets[n]:offsets[n + 1]``."""

    pairs: np.ndarray
    times: np.ndarray
    offsets: np.ndarray


class TokenSequence(NamedTuple):
    """One tokenizer's flattened output: the id, word index and group index of each token."""

    ids: np.ndarray
    word_of: np.ndarray
    group_of: np.ndarray


class Alignment:
    """Aligned token groups for a batch of words.

    A word that fails to round-trip through either tokenizer is marked ``garbled`` and has no tokens.
    """

    def __init__(
        self, words: pa.Array, tokenizers: tuple[JsonTokenizer, PieceTokenizer]
    ):
        self.words = len(words)
        encoded = [tokenizer.encode(words) for tokenizer in tokenizers]
        decoded = [
            t.token_bytes.take(ids.flatten()) for t, ids in zip(tokenizers, encoded)
        ]
        self.garbled = np.zeros(len(words), bool)
        for ids, pieces in zip(encoded, decoded, strict=True):
            reconstructed = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, pieces), b""
            )
            self.garbled |= pc.not_equal(reconstructed, words).to_numpy(
                zero_copy_only=False
            )

        tokens = []
        end_counts = np.zeros(words.nbytes + 1, np.uint8)
        for ids, pieces in zip(encoded, decoded, strict=True):
            word_idx = pc.list_parent_indices(ids).to_numpy()
            is_valid = ~self.garbled[word_idx]
            ends = np.cumsum(pc.binary_length(pieces).to_numpy()[is_valid])
            end_counts[ends] += 1
            tokens.append(
                (ids.flatten().to_numpy()[is_valid], word_idx[is_valid], ends)
            )
        boundaries = np.flatnonzero(end_counts == 2)
        self.a, self.b = (
            TokenSequence(ids, idx, np.searchsorted(boundaries, ends))
            for ids, idx, ends in tokens
        )
        self.word_of_group = np.empty(len(boundaries), np.int64)
        self.word_of_group[self.a.group_of] = self.a.word_of

    @cached_property
    def links(self) -> Links:
        """The linked id pairs and their counts for each word.

        In a long run of one character, the tokenizations may never share a boundary. Ids are
        therefore counted per group before pairing, so the cost scales with a group's distinct ids
        rather than its length.
        """
        (a_keys, a_counts), (b_keys, b_counts) = (
            np.unique(seq.group_of << ID_BITS | seq.ids, return_counts=True)
            for seq in (self.a, self.b)
        )
        group = a_keys >> ID_BITS
        b_sizes = np.bincount(b_keys >> ID_BITS)
        a_idx, b_idx = expand_ranges(
            (np.cumsum(b_sizes) - b_sizes)[group], b_sizes[group]
        )
        return Links(
            pairs=(a_keys[a_idx] & ID_MASK) << ID_BITS | b_keys[b_idx] & ID_MASK,
            times=a_counts[a_idx] * b_counts[b_idx],
            offsets=np.searchsorted(
                self.word_of_group[group[a_idx]], np.arange(self.words + 1)
            ),
        )

    def spelled_out(self) -> pa.Array:
        """Format each word's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
        n_groups = len(self.word_of_group)
        id_strings = (
            pc.binary_join(
                to_list_array(pc.cast(seq.ids, pa.string()), seq.group_of, n_groups),
                ",",
            )
            for seq in (self.a, self.b)
        )
        group_strings = pc.binary_join_element_wise(*id_strings, "|")
        return pc.binary_join(
            to_list_array(group_strings, self.word_of_group, self.words), ";"
        )
