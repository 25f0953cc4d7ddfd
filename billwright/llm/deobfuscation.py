"""Restore words obfuscated with homoglyphs, spacing or repeated letters.

Obfuscated text is modelled as plain text sent through a noisy channel. Each observed character has
a few candidates: itself, a letter it resembles, or epsilon (deletion). These form a lattice, and
the Viterbi algorithm finds the path that minimizes the sum of channel and language model costs.
All costs are negative log probabilities.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.llm.batches import (
    to_list_array,
    expand_ranges,
    limit_arrow_batch_size,
    map_texts,
    split_tokens,
    iter_text_slices,
)

# Maps each character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "\N{GREEK SMALL LETTER ALPHA}": "a",
    "\N{GREEK SMALL LETTER IOTA}": "i",
    "\N{GREEK SMALL LETTER OMICRON}": "o",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER U}": "y",
    "\N{CYRILLIC SMALL LETTER HA}": "x",
    "\N{CYRILLIC SMALL LETTER DZE}": "s",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
}
# Spaces, punctuation and invisible characters that may be inserted between the letters of a word.
SEPARATORS = (
    " .,-_*~/"
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}"
)
_PUNCTUATION = "\"'().,;:?!"

_PUNCTUATION_COST = 2.5  # keep punctuation that is not followed by a letter
_SIGN_COST = 5.0  # keep punctuation that is followed by a letter
_DIGIT_COST = 7.0  # keep a digit among letters
_HOMOGLYPH_COST = 4.0
_SEPARATOR_COST = (
    5.0  # delete an isolated separator; free if one follows every character
)
_SPLIT_COST = 9.0  # merge two longer whitespace-separated tokens into one word
_DOUBLING_COST = 8.0  # collapse a doubled letter; longer runs collapse at no cost
_TRIPLE_COST = 6.0  # keep the same letter three times in a row

# The model's alphabet is a word boundary, a-z, and 13 buckets for all other letters.
_ALPHABET_SIZE = 40
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)

# Approximate cells per decoding batch. Lattices are never split and count as at least _MIN_CELLS.
_CELLS_AT_ONCE = 2**17
_MIN_CELLS = 8
_REBASING_STEPS = 32
_EPSILON = 0


def train_character_model(docs_df: DataFrame) -> np.ndarray:
    """Train a character 4-gram model: each symbol's cost given the previous three in its word.

    The table has a fixed size of 10 MB. Witten-Bell smoothing estimates unseen n-grams from lower
    orders, so even an empty corpus gives a usable model.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    observed_ngrams = (
        docs_df.select(F.make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_ngrams, "sequence BIGINT, times BIGINT")
        .groupBy("sequence")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    counts[observed_ngrams["sequence"].to_numpy()] = observed_ngrams["times"].to_numpy()
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        num_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return -np.log(probs).astype(np.float32).ravel()


def deobfuscated_text(spark: SparkSession, character_model: np.ndarray) -> Column:
    """Return a column that applies :func:`deobfuscate` to the ``text`` column."""
    model_broadcast = spark.sparkContext.broadcast(character_model)
    return map_texts(lambda texts: deobfuscate(texts, model_broadcast.value), "STRING")


def deobfuscate(texts: pa.Array, character_model: np.ndarray) -> pa.Array:
    """Return the most likely plain form of each text, lowercased and with normalized whitespace.

    A separate lattice is decoded for each word, each run of three or more single characters, and
    each run of tokens that the model finds far more likely as one word. Words without letters, such
    as numbers, are left unchanged.
    """
    tokens, token_ids, text_indices = split_tokens(texts)
    joins_previous = _detect_spaced_letters(tokens, token_ids, text_indices)
    joins_previous[1:] |= _detect_split_words(tokens, token_ids, character_model) & (
        text_indices[:-1] == text_indices[1:]
    )
    spans, token_ids, text_indices = _merge_token_runs(
        tokens, token_ids, text_indices, joins_previous
    )
    code_points, starts, lengths = _tokens_to_code_points(spans)
    if not len(code_points):
        return pa.array([""] * len(texts))
    deletion_costs = _deletion_costs(code_points)

    is_ambiguous = np.isfinite(deletion_costs) | np.isin(
        code_points, _to_code_points("".join(HOMOGLYPHS))
    )
    has_letter = np.logical_or.reduceat(_to_symbols(code_points) > 0, starts)
    needs_decoding = has_letter & np.logical_or.reduceat(is_ambiguous, starts)
    decoded = _decode(
        code_points,
        deletion_costs,
        starts[needs_decoding],
        lengths[needs_decoding],
        character_model,
    )

    decoded_text = decoded[decoded != _EPSILON].tobytes().decode("utf-32-le")
    words = pc.split_pattern(pa.array([decoded_text]), "\n").flatten()
    return pc.binary_join(
        to_list_array(words.take(token_ids), text_indices, len(texts)), " "
    )


def viterbi(
    symbols: np.ndarray,
    silent: np.ndarray,
    costs: np.ndarray,
    lengths: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Return each cell's candidate index on the minimum-cost path, for a batch of lattices.

    The first three arrays have a row per cell and a column per candidate. ``silent`` marks epsilon
    candidates, and missing candidates have infinite cost. The lattices are consecutive runs of
    ``lengths`` cells.
    """
    lattice_starts = np.cumsum(lengths) - lengths
    lattice = np.arange(len(lengths))
    context = np.zeros(len(lengths), np.int64)
    path_cost = np.zeros(len(lengths), np.float32)
    backpointers = []
    for step in range(lengths.max()):
        active_paths = np.flatnonzero(lengths[lattice] > step)
        parent, candidate = np.nonzero(
            np.isfinite(costs[lattice_starts[lattice[active_paths]] + step])
        )
        parent = active_paths[parent]
        lattice = lattice[parent]
        context = context[parent]
        cell = lattice_starts[lattice] + step
        symbol = symbols[cell, candidate]
        ngram = context * _ALPHABET_SIZE + symbol
        is_emitted = ~silent[cell, candidate] & (ngram > 0)
        path_cost = (
            path_cost[parent]
            + costs[cell, candidate]
            + is_emitted * character_model[ngram]
        )
        context = np.where(is_emitted, (symbol > 0) * (ngram % _NUM_CONTEXTS), context)

        # Keep only the lowest-cost path per context, and a single path at a lattice's last cell.
        is_last = lengths[lattice] == step + 1
        state = lattice * _NUM_CONTEXTS + np.where(is_last, 0, context)
        # Costs are non-negative, so their bit patterns sort in numeric order.
        order = np.argsort(
            state << 32 | path_cost.astype(np.float32).view(np.uint32), kind="stable"
        )
        best = order[np.diff(state[order], prepend=-1) != 0]
        lattice = lattice[best]
        context = context[best]
        path_cost = path_cost[best]
        backpointers.append(
            np.array(
                [parent[best], cell[best], candidate[best], is_last[best]], np.int32
            )
        )
        if (step + 1) % _REBASING_STEPS == 0:
            # Only relative costs matter; subtract the minimum to keep precision in long lattices.
            group_starts = np.flatnonzero(np.diff(lattice, prepend=-1))
            path_cost -= np.minimum.reduceat(path_cost, group_starts).repeat(
                np.diff(group_starts, append=len(path_cost))
            )

    best_candidates = np.empty(len(costs), np.int64)
    paths = np.empty(0, np.int64)
    for parent, cell, candidate, is_last in reversed(backpointers):
        paths = np.append(paths, np.flatnonzero(is_last))
        best_candidates[cell[paths]] = candidate[paths]
        paths = parent[paths]
    return best_candidates


def _decode(
    code_points: np.ndarray,
    deletion_costs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Return a copy of ``code_points`` with each given span replaced by its best decoding."""
    # A batch takes as many steps as its longest lattice, so group lattices of similar length.
    length_order = np.argsort(lengths, kind="stable")
    batch_ids = (
        np.cumsum(np.maximum(lengths[length_order], _MIN_CELLS)) // _CELLS_AT_ONCE
    )

    decoded = code_points.copy()
    for batch in filter(
        len, np.split(length_order, np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        _, cells = expand_ranges(starts[batch], lengths[batch])
        candidates, costs = _build_lattice(code_points, deletion_costs, cells)
        is_epsilon = candidates == _EPSILON
        best_candidates = viterbi(
            _to_symbols(candidates), is_epsilon, costs, lengths[batch], character_model
        )
        decoded[cells] = candidates[np.arange(len(cells)), best_candidates]
    return decoded


def _build_lattice(
    code_points: np.ndarray, deletion_costs: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates (literal, homoglyph substitutions, epsilon) and costs at ``cells``."""
    # The last row is empty; all higher code points are clipped to it.
    homoglyph_table = np.zeros(
        (ord(max(HOMOGLYPHS)) + 2, max(map(len, HOMOGLYPHS.values()))), np.uint32
    )
    for glyph, letters in HOMOGLYPHS.items():
        homoglyph_table[ord(glyph), : len(letters)] = _to_code_points(letters)
    observed = code_points[cells]
    letters = homoglyph_table.take(observed, axis=0, mode="clip")
    is_triple = (observed == code_points[cells - 1]) & (
        observed == code_points[cells - 2]
    )
    precedes_letter = _to_symbols(code_points.take(cells + 1, mode="clip")) > 0
    non_letter_costs = np.where(
        precedes_letter & (observed > ord(" ")), _SIGN_COST, _PUNCTUATION_COST
    )
    non_letter_costs[np.isin(observed, _to_code_points(digits))] = _DIGIT_COST
    literal_costs = np.where(
        _to_symbols(observed) > 0, is_triple * _TRIPLE_COST, non_letter_costs
    )
    substitution_costs = np.where(letters > 0, _HOMOGLYPH_COST, np.inf)
    return (
        np.column_stack([observed, letters, np.full_like(observed, _EPSILON)]),
        np.column_stack(
            [literal_costs, substitution_costs, deletion_costs[cells]]
        ).astype(np.float32),
    )


def _deletion_costs(code_points: np.ndarray) -> np.ndarray:
    """Return each character's deletion cost, which is finite only for separators and repeats."""
    prev_chars = np.roll(code_points, 1)
    next_chars = np.roll(code_points, -1)
    is_interior = (prev_chars != ord("\n")) & (next_chars != ord("\n"))
    is_repeat = (code_points == prev_chars) & (code_points != ord("\n"))
    costs = np.full(len(code_points), np.inf, np.float32)
    is_separator = is_interior & np.isin(code_points, _to_code_points(SEPARATORS))
    costs[is_separator] = _SEPARATOR_COST
    is_alternating = (code_points == np.roll(code_points, 2)) | (
        code_points == np.roll(code_points, -2)
    )
    costs[
        is_separator
        & is_alternating
        & ~np.roll(is_separator, 1)
        & ~np.roll(is_separator, -1)
    ] = 0
    costs[is_repeat] = _DOUBLING_COST
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = 0
    return costs


def _detect_spaced_letters(
    tokens: pa.Array, token_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag tokens that continue a run of three or more single characters, such as ``b a d``."""
    is_single_char = (
        pc.utf8_length(pc.ascii_trim(tokens, _PUNCTUATION)).to_numpy() <= 1
    )[token_ids]
    starts_triple = (
        is_single_char[:-2]
        & is_single_char[1:-1]
        & is_single_char[2:]
        & (text_indices[:-2] == text_indices[2:])
    )
    joins_previous = np.zeros(len(token_ids), bool)
    joins_previous[1:-1] = starts_triple
    joins_previous[2:] |= starts_triple
    return joins_previous


def _detect_split_words(
    tokens: pa.Array, token_ids: np.ndarray, character_model: np.ndarray
) -> np.ndarray:
    """Flag adjacent token pairs that are likely one split word, such as ``stu pid``.

    The model would misjudge tokens with homoglyphs or symbols, as in ``stu p1d``, so these are
    decoded first. A pair is not merged if neither token has a letter or punctuation borders the gap.
    """
    code_points, starts, lengths = _tokens_to_code_points(tokens)
    symbols = _to_symbols(code_points)
    ends = starts + lengths - 1
    left, right = token_ids[:-1], token_ids[1:]
    is_homoglyph = np.isin(code_points, _to_code_points("".join(HOMOGLYPHS)))
    has_letter, has_homoglyph_letter = (
        np.logical_or.reduceat(mask, starts)
        for mask in (symbols > 0, is_homoglyph & (symbols > 0))
    )
    is_alpha, is_alpha_trimmed = (
        pc.utf8_is_alpha(strings).to_numpy(zero_copy_only=False) & ~has_homoglyph_letter
        for strings in (tokens, pc.ascii_rtrim(tokens, _PUNCTUATION))
    )
    is_literal_pair = is_alpha[left] & is_alpha_trimmed[right]
    should_merge = is_literal_pair & _should_merge_literal(
        symbols, starts, ends, left, right, character_model
    )

    may_be_letter = is_homoglyph | (symbols > 0)
    is_joinable = may_be_letter[ends - 1][left] & may_be_letter[starts][right]
    ambiguous_pairs = np.flatnonzero(
        ~is_literal_pair & is_joinable & (has_letter[left] | has_letter[right])
    )
    if len(ambiguous_pairs):
        should_merge[ambiguous_pairs] = _should_merge_decoded(
            tokens, left[ambiguous_pairs], right[ambiguous_pairs], character_model
        )
    return should_merge


def _should_merge_decoded(
    tokens: pa.Array, left: np.ndarray, right: np.ndarray, character_model: np.ndarray
) -> np.ndarray:
    """Flag token pairs whose best decoding deletes the space and forms a plausible word.

    Each pair is one lattice, since only the other token resolves ``10t`` to ``iot`` or ``lot``.
    """
    unique_pairs, pair_indices = np.unique(
        left.astype(np.int64) * len(tokens) + right, return_inverse=True
    )
    pair_tokens = (
        tokens.take(token_ids) for token_ids in np.divmod(unique_pairs, len(tokens))
    )
    spans = pc.binary_join_element_wise(*pair_tokens, pa.scalar(" ", tokens.type))
    code_points, starts, lengths = _tokens_to_code_points(spans)
    space_indices = np.flatnonzero(code_points == ord(" "))
    deletion_costs = _deletion_costs(code_points)
    deletion_costs[space_indices] = _PUNCTUATION_COST + _SPLIT_COST
    decoded = _decode(code_points, deletion_costs, starts, lengths, character_model)
    is_space_deleted = decoded[space_indices] == _EPSILON

    decoded[space_indices] = ord("\n")
    decoded = decoded[decoded != _EPSILON]
    ends = np.flatnonzero(decoded == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    left_indices = np.arange(0, len(ends), 2)
    is_likely_word = _should_merge_literal(
        _to_symbols(decoded),
        starts,
        ends,
        left_indices,
        left_indices + 1,
        character_model,
    )
    return (is_space_deleted & is_likely_word)[pair_indices]


def _should_merge_literal(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Flag token pairs that, as written, are far more likely to be one word.

    The split and merged paths differ only while the boundary is within the n-gram context, so only
    the second token's prefix is compared. The merged prefix must also score better than random
    symbols, or any two fragments would be merged just to avoid an unlikely word ending.
    """
    prefix_symbols = [
        symbols[np.minimum(starts + offset, ends)] for offset in range(_NGRAM_ORDER - 1)
    ]

    def compute_prefix_cost(
        context: np.ndarray | int, token_ids: np.ndarray | slice
    ) -> np.ndarray:
        total_cost = 0
        for symbol in (
            symbols_at_offset[token_ids] for symbols_at_offset in prefix_symbols
        ):
            ngram = context * _ALPHABET_SIZE + symbol
            total_cost = total_cost + (ngram > 0) * character_model[ngram]
            context = (symbol > 0) * (ngram % _NUM_CONTEXTS)
        return total_cost

    end_ngram = _ngram_indices(symbols)[ends][left]
    split_cost = character_model[end_ngram] + compute_prefix_cost(0, slice(None))[right]
    merged_cost = compute_prefix_cost(end_ngram // _ALPHABET_SIZE, right)
    return merged_cost < np.minimum(
        split_cost - _SPLIT_COST, len(prefix_symbols) * np.log(_ALPHABET_SIZE)
    )


def _merge_token_runs(
    tokens: pa.Array,
    token_ids: np.ndarray,
    text_indices: np.ndarray,
    joins_previous: np.ndarray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run linked by ``joins_previous`` into a new token appended to ``tokens``."""
    is_run_start = np.roll(joins_previous, -1) & ~joins_previous
    member_indices = np.flatnonzero(is_run_start | joins_previous)
    runs = to_list_array(
        tokens.take(token_ids[member_indices]),
        np.cumsum(is_run_start[member_indices]) - 1,
        is_run_start.sum(),
    )
    token_ids = token_ids.copy()
    token_ids[is_run_start] = len(tokens) + np.arange(len(runs))
    merged_tokens = pc.binary_join(runs, pa.scalar(" ", tokens.type))
    return (
        pa.concat_arrays([tokens, merged_tokens]),
        token_ids[~joins_previous],
        text_indices[~joins_previous],
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the symbol n-grams in one partition's texts."""
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER, np.int64)
    for texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        tokens, token_ids, _ = split_tokens(texts)
        code_points, _, lengths = _tokens_to_code_points(tokens)
        ngrams = _ngram_indices(_to_symbols(code_points))
        np.add.at(
            counts,
            ngrams,
            np.repeat(np.bincount(token_ids, minlength=len(tokens)), lengths),
        )
    # Skip n-gram 0 (consecutive word boundaries), which the model ignores.
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"sequence": observed_ngrams, "times": counts[observed_ngrams]}
    )


def _ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context within the word as an index into the model."""
    ngrams, within_word = symbols.copy(), True
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag)
        within_word &= lagged_symbols > 0
        ngrams += within_word * lagged_symbols * _ALPHABET_SIZE**lag
    return ngrams


def _tokens_to_code_points(
    tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, offsets and lengths of the lowercased, newline-terminated tokens."""
    lowercased = pc.utf8_lower(tokens)
    lengths = pc.utf8_length(lowercased).to_numpy().astype(np.int64) + 1
    joined = pc.binary_join(
        to_list_array(lowercased, np.zeros(len(lowercased)), 1),
        pa.scalar("\n", lowercased.type),
    )
    code_points = _to_code_points(joined[0].as_py() + "\n")[: lengths.sum()]
    return code_points, np.cumsum(lengths) - lengths, lengths


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its language model symbol, or 0 if it is not a letter."""
    ascii_table = np.zeros(128, np.int32)
    ascii_table[_to_code_points(ascii_lowercase)] = np.arange(1, 27)
    symbols = ascii_table.take(code_points, mode="clip")
    is_non_ascii = code_points > 127
    non_ascii_chars = code_points[is_non_ascii]
    symbols[is_non_ascii] = np.char.isalpha(non_ascii_chars.view("<U1")) * (
        27 + non_ascii_chars % (_ALPHABET_SIZE - 27)
    )
    return symbols


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
