"""Run pretrained tokenizers inside Spark tasks, encoding each distinct word only once.

Encoding is by far the most expensive step of a tokenization job, and most words in a corpus are
repeats. Texts are therefore split at boundaries that no token can cross, and each task caches its
results per word. If splitting is not known to be safe for a tokenizer, it receives whole texts.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_CACHE_BYTES = 40 * 2**20

_ID_LISTS = pa.list_(pa.int32())
_WORDS_PER_INPUT = 64
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class JsonTokenizer:
    """A ``tokenizers`` tokenizer loaded from the contents of its JSON file.

    No special tokens are added, and padding and truncation are disabled. Special token strings are
    encoded as ordinary text if ``plain_specials`` is set, and as special tokens otherwise.
    """

    def __init__(self, content: bytes, plain_specials: bool):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
            and _all_single_words(
                pa.array([t["content"] for t in added_tokens], pa.binary())
            )
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word.

        The library's per-input overhead far exceeds its per-word cost, so words are concatenated
        wherever the pre-tokenizer would split them again. The ids are then split by byte length.
        """
        if self.by_words:
            data, offsets = _to_byte_buffer(words)
            can_merge = _find_word_boundaries(data)[offsets]
            can_merge[::_WORDS_PER_INPUT] = False
            ids = self._encode_each(
                _from_byte_buffer(data, offsets[~can_merge])
            ).flatten()
            ends = np.append(
                0, np.cumsum(pc.binary_length(self.token_bytes).take(ids).to_numpy())
            )
            token_offsets = np.searchsorted(ends, offsets)
            if ends[-1] == offsets[-1] and np.array_equal(ends[token_offsets], offsets):
                return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
        return self._encode_each(words)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by id."""
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        latin1_tokens = ((token or "").translate(byte_decoder) for token in tokens)
        return pa.array([token.encode("latin-1", "ignore") for token in latin1_tokens])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            _to_strings(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


class PieceTokenizer:
    """A SentencePiece model that adds a prefix space, loaded from the contents of its file."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(piece_bytes)
        self._lead = self._model.encode("\n")
        self.by_words = (
            [piece_bytes[token_id] for token_id in self._lead] == [b" ", b"\n"]
            and all(piece == b"\n" for piece in piece_bytes if b"\n" in piece)
            and _all_single_words(self.token_bytes)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. A text's first word must include the prefix space."""
        if not self.by_words:
            unprefixed = [text[1:] for text in _to_strings(words)]
            return pa.array(self._model.encode(unprefixed, num_threads=1), _ID_LISTS)
        # A newline never merges with other pieces, so it separates the prefix space from the word.
        ids = self._model.encode(
            ["\n" + word for word in _to_strings(words)], num_threads=1
        )
        return pc.list_slice(pa.array(ids, _ID_LISTS), len(self._lead))


class WordResults(NamedTuple):
    """Dictionary-encoded per-word results for a batch of texts.

    ``numbers[firsts[n]:firsts[n + 1]]`` are the indices into ``results`` for text ``n``.
    """

    results: pa.Array
    numbers: np.ndarray
    firsts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per entry in ``results``, over the words of each text."""
        return segmented_sum(values[self.numbers], self.firsts)


class WordCache:
    """Applies ``compute`` to the words of each text, caching up to about ``limit`` bytes."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        by_words: bool,
        limit: int = WORD_CACHE_BYTES,
    ):
        self._compute = compute
        self._by_words = by_words
        self._limit = limit
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)
        self._reused = np.zeros(0, bool)

    def apply(self, texts: pa.Array) -> WordResults:
        """Return per-word results for ``texts``, which must be non-null. Empty texts have none."""
        words, text_offsets = split_words(texts, self._by_words)
        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_idx >= 0)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx[hits]] = hits
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        self._reused[hits] = True
        self._reused = np.append(self._reused, np.zeros(len(new_words), bool))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        results = self._results.take(cache_idx)
        if self._words.nbytes + self._results.nbytes > self._limit:
            self._forget_rare_words()
        return WordResults(results, encoded.indices.to_numpy(), text_offsets)

    def _forget_rare_words(self) -> None:
        retained_idx = np.flatnonzero(self._reused)[: len(self._words) // 2]
        self._words, self._results = self._words.take(retained_idx), self._results.take(
            retained_idx
        )
        self._reused = np.zeros(len(retained_idx), bool)


def split_words(texts: pa.Array, by_words: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of words and the offsets that delimit each text.

    The split is lossless, so words keep their leading whitespace. If ``by_words`` is false, each
    text is treated as a single word.
    """
    data, offsets = _to_byte_buffer(texts.cast(pa.binary()))
    is_start = _find_word_boundaries(data) & by_words
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return _from_byte_buffer(data, starts), np.searchsorted(starts, offsets)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of each segment ``values[offsets[n]:offsets[n + 1]]``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the byte offsets of UTF-8 text, including the end offset.

    A word starts at a space or newline not preceded by whitespace, and at a period or comma
    preceded by a letter a-z.
    """
    is_start = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_start[space_idx] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_start[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    return is_start


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b"")[
        0
    ].as_buffer()
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    return np.frombuffer(buffer, np.uint8), offsets


def _from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _all_single_words(tokens: pa.Array) -> bool:
    return bool((np.diff(split_words(tokens)[1]) <= 1).all())


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
