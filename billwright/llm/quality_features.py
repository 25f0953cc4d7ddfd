"""Feature extraction for the quality classifiers. The content and metadata views are disjoint."""

import zlib
from collections import Counter
from collections.abc import Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.columns import quoted
from billwright.llm.batches import map_texts

_WORD_HASH_BUCKETS = 128
_CATEGORY_HASH_BUCKETS = 32


def content_features() -> Column:
    """Build features from ``text``: character and hashed word frequencies, and repetition metrics."""
    return map_texts(_extract_content_features, "ARRAY<FLOAT>")


def metadata_features(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> Column:
    """Build features from page metadata and layout, without using the words in the text.

    Combines hashed one-hot encodings of ``categorical_cols``, log-scaled ``numeric_cols`` and
    log-scaled layout statistics: line count, mean line length and maximum line length.
    """
    buckets = f"sequence(0, {_CATEGORY_HASH_BUCKETS - 1})"
    feature_exprs = [
        *(
            f"transform({buckets}, slot -> IF(slot = pmod(hash({name}), {_CATEGORY_HASH_BUCKETS}), 1F, 0F))"
            for name in map(quoted, categorical_cols)
        ),
        *(
            f"array(float(log1p(greatest({name}, 0))))"
            for name in map(quoted, numeric_cols)
        ),
    ]
    line_lengths = (
        r"transform(split(coalesce(text, ''), '\n'), line -> octet_length(line))"
    )
    line_stats = "array(size(each), coalesce(octet_length(text), 0) / size(each), array_max(each))"
    layout = f"transform(transform(array({line_lengths}), each -> {line_stats})[0], n -> float(log1p(n)))"
    return F.concat(*map(F.expr, [layout, *feature_exprs]))


def _extract_content_features(texts: pa.Array) -> pa.Array:
    vectors = map(_content, texts.cast(pa.large_binary()).to_pylist())
    return pa.array(
        [features.astype(np.float32) for features in vectors], pa.list_(pa.float32())
    )


def _content(text: bytes) -> np.ndarray:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words = text.lower().split()
    word_counts = Counter(words)
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % _WORD_HASH_BUCKETS
    word_freqs = np.fromiter(word_counts.values(), float) / max(len(words), 1)
    adjacent_repeat_rate = sum(map(eq, words, words[1:])) / max(len(words), 1)
    class_freqs = [
        byte_freqs[ord(a) : ord(b) + 1].sum()
        for a, b in ("AZ", "az", "09", "!+", "\x80\xff")
    ]
    repetition = [
        adjacent_repeat_rate,
        word_freqs.max(initial=0),
        1 - len(word_counts) / max(len(words), 1),
    ]
    bucket_freqs = np.bincount(buckets, word_freqs, _WORD_HASH_BUCKETS)
    lines = text.split(b"\n")
    repetition.append(1 - len(set(lines)) / len(lines))
    log_compression = np.log(len(zlib.compress(text, 1)) / (len(text) + 8))
    sqrt_freqs = np.sqrt(
        np.concatenate(
            [byte_freqs[ord(" ") : 127], class_freqs, repetition, bucket_freqs]
        )
    )
    return np.append(
        sqrt_freqs,
        [log_compression, log_compression**2, log_compression * np.log1p(len(text))],
    )
