"""Synthetic documents for the corpus tests. No text here comes from a real source."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "doc",
        "rank",
        "key",
        "size",
        "score",
        "shard",
        "label",
        "position",
        "found",
    ),
    *(
        "passages",
        "lines",
        "kept",
        "draw",
        "content",
        "host",
        "address",
        "rest",
        "a.b",
        "Target",
    ),
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we yi".split()


def prose(seed, words: int = 60) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from auto-numbered texts or ``(doc_id, text[, source])``."""

    def make_row(doc_id, text, source="web"):
        return (
            doc_id,
            text,
            source and "en",
            source,
            None if text is None else len(text),
        )

    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    return make_df(spark, DOCUMENTS_SCHEMA, [make_row(*row) for row in rows_with_ids])


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (None, prose("no id")),
        (None, None, None),
        (4, prose("twice")),
        (4, prose("twice")),
        (5, prose("one id")),
        (5, prose("two texts"), None),
        (-(2**63), "请求 📱 İß é\x00x y"),
        (2**63 - 1, prose("long", 100_000)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``"mine"`` for each name in ``CLASHING_NAMES``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_passed_through(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that names are unique and clashing columns, except ``output_columns``, are unchanged."""
    names = [name.lower() for name in result_df.columns]
    assert len(set(names)) == len(names)
    passthrough_columns = [
        f"`{name}`" for name in CLASHING_NAMES if name.lower() not in output_columns
    ]
    assert set(result_df.selectExpr(*passthrough_columns).first()) == {"mine"}


def make_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random texts from characters and sequences that tokenizers treat specially."""
    fragments = [
        *(
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\r",
            "\t",
            "\x0b",
            "\x1c",
            "\x00",
            "\x7f",
            "\x85",
        ),
        *("\xa0", " ", " ", " ", "　", "​", ".", ",", "...", "'s", "'", "-"),
        *(
            "the",
            "Word",
            "a",
            "zz",
            "e.g",
            "1",
            "2025",
            "é",
            "ß",
            "请求",
            "の",
            "📱",
            "«",
            "<s>",
        ),
        "<|endoftext|>",
    ]
    rng = Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]
