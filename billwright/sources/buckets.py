"""Hash bucketing, so that a key lookup reads only a small part of a table.

The bucket count is a power of two, and the partition column ``bucket`` is that count plus the
row's bucket index. Each partition directory name therefore encodes its bucket count. Readers do
not need to know the count, and partitions written with different counts remain valid.
"""

from math import ceil, log2

_MAX_BUCKET_DOUBLINGS = 12


def bucket_count(size: int, bucket_size: int) -> int:
    """Return the bucket count for the given data size: a power of two from 1 to 4,096."""
    return 2 ** min(ceil(log2(max(size / bucket_size, 1))), _MAX_BUCKET_DOUBLINGS)


def bucket_expr(key: str, count: int) -> str:
    """Build the SQL expression that computes ``bucket`` for a bigint key."""
    return f"INT({count} + pmod(xxhash64({key}), {count}))"


def bucket_pruning_predicate(key: str) -> str:
    """Build a predicate for buckets that may hold ``key``. A constant key prunes the others."""
    counts = (2**exponent for exponent in range(_MAX_BUCKET_DOUBLINGS, -1, -1))
    count_expr = f"CASE {' '.join(f'WHEN bucket >= {count} THEN {count}' for count in counts)} END"
    return f"pmod(bucket ^ xxhash64({key}), {count_expr}) = 0"


def lookup_options(key: str) -> dict[str, str]:
    """Return Parquet write options that enable data skipping in files sorted by ``key``.

    Small row groups keep min/max ranges narrow. A row group with too many keys for dictionary
    encoding gets a Bloom filter, which rules out absent keys within its range.
    """
    return {
        "parquet.block.size": str(16 * 2**20),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
