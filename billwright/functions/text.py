"""String expressions for ID parsing, trimming, tokenization and JSON handling."""

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def parse_id(text: str) -> str:
    """Parse a user-entered ID as a bigint; return null unless it is all ASCII digits and in range.

    A plain cast would accept padded or signed strings and could match an unintended ID.
    """
    return rf"CASE WHEN {text} RLIKE r'\A[0-9]+\z' THEN try_cast({text} AS BIGINT) END"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    characters = "".join(f"\\u{code:04x}" for code in _WHITE_SPACE)
    return f"btrim({text}, '{characters}')"


def terms(text: str) -> str:
    """Tokenize text into lowercase search terms (runs of letters and decimal digits)."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"


def parse_json_strict(text: str) -> str:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the
    string is wrapped in an array with its own hash appended as a sentinel, which parses as the
    second element only if there is no trailing content.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_fully_parsed = f"try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text})"
    first_value = "try_variant_get(parsed, '$[0]')"
    return f"transform(array({wrapped}), parsed -> IF({is_fully_parsed}, {first_value}, NULL))[0]"


def ascii_json_string(text: str) -> str:
    """Encode text as a quoted, ASCII-only JSON string with lowercase ``\\uxxxx`` escapes."""
    safe_char = r"[ !#-\[\]-~]"
    short_escapes = (
        r"""map('"', r'\"', '\\', r'\\', '\b', r'\b', '\t', r'\t', """
        r"""'\n', r'\n', '\u000c', r'\f', '\r', r'\r')"""
    )
    code_units = (
        r"regexp_replace(lcase(hex(encode(piece, 'UTF-16BE'))), '(....)', r'\\u$1')"
    )
    escaped = f"IF(piece RLIKE r'^{safe_char}', piece, coalesce({short_escapes}[piece], {code_units}))"
    pieces = f"regexp_extract_all({text}, r'(?s){safe_char}++|.', 0)"
    encoded = f"array_join(transform({pieces}, piece -> {escaped}), '')"
    return rf"""concat('"', IF({text} RLIKE r'\A{safe_char}*+\z', {text}, {encoded}), '"')"""
