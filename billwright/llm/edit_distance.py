"""SQL expressions for comparing strings by character-level Levenshtein distance."""


def banded_distance(a: str, b: str, max_edits: int) -> str:
    """Build SQL for the edit distance: exact up to ``max_edits``, otherwise some value above it.

    Uses Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003). One integer holds the
    vertical deltas of the ``2 * max_edits + 1`` cells around the diagonal, and each character
    of ``b`` updates them all at once, regardless of string length.
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    above_diagonal_mask = 2**max_edits - 1
    padding = f"array_repeat('', {max_edits})"
    match_mask = " | ".join(
        f"IF(s.rows[at + {bit}] = c, {2**bit}L, 0L)" for bit in range(band_width)
    )
    # Bit vectors marking where the diagonal delta is 0 (D0) and the horizontal delta is +1 (HP).
    diagonal_zero = "(((equal & v.up) + v.up) ^ v.up) | equal | v.down"
    horizontal_positive = "(v.down | ~(free | v.up))"
    next_state = f"""
        struct(
            ((free & v.up) | ~(shiftright(free, 1) | {horizontal_positive})) & {band_mask} AS up,
            shiftright(free, 1) & {horizontal_positive} AS down,
            v.edits + 1 - getbit(free, {max_edits} + s.gap) AS edits
        )
    """
    distance = f"""
        aggregate(
            transform(s.columns, (c, at) -> {match_mask}),
            struct({band_mask - above_diagonal_mask}L AS up, {above_diagonal_mask}L AS down, abs(s.gap) AS edits),
            (v, equal) -> {_let("free", f"({diagonal_zero}) & {band_mask}", next_state)}
        ).edits
    """
    input_struct = f"""
        struct(
            concat({padding}, {_split_characters(a)}, {padding}, {padding}) AS rows,
            {_split_characters(b)} AS columns,
            length({a}) - length({b}) AS gap
        )
    """
    return _let(
        "s", input_struct, f"IF(abs(s.gap) > {max_edits}, abs(s.gap), {distance})"
    )


def bigram_sketch(text: str) -> str:
    """Build SQL for a 64-bit parity sketch of character bigrams. One edit flips at most 4 bits."""
    bigram_bits = (
        "transform(cs, (c, at) -> shiftleft(1L, hash(get(cs, at - 1), c) & 63))"
    )
    return _let(
        "cs",
        _split_characters(text),
        f"aggregate({bigram_bits}, 0L, (bits, bit) -> bits ^ bit)",
    )


def _split_characters(text: str) -> str:
    return f"array_remove(split({text}, ''), '')"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
