"""Tests for exact percentiles against a sort-based reference implementation."""

import random
from fractions import Fraction
from math import ceil

import pyarrow.parquet as pq

from billwright.functions.columns import aliased_columns
from billwright.operators.percentiles import percentile_expr, with_positions
from tests.building import make_df, values

QUANTILES = (0, 0.07, 0.5, 0.95, 0.999, 1)


def compute_percentiles(ranked_df):
    agg_exprs = {
        f"p{i}": percentile_expr("n", quantile) for i, quantile in enumerate(QUANTILES)
    }
    return values(ranked_df.groupBy("name").agg(*aliased_columns(**agg_exprs)))


def test_percentiles_match_reference_with_skew_ties_and_nulls(spark, either_join):
    rng = random.Random(0)
    groups = {
        None: [rng.randrange(10**6) for _ in range(3000)] + [None] * 2000,
        "a hundred": list(range(100)),
        "no values": [None] * 1500,
        "one": [7],
        "tied": [5] * 3000 + [rng.randrange(10) for _ in range(500)],
    }
    rows = [(name, n) for name, group_values in groups.items() for n in group_values]
    rng.shuffle(rows)
    expected = []
    for name, group_values in groups.items():
        sorted_values = sorted(n for n in group_values if n is not None) or [None]
        positions = (
            max(ceil(Fraction(str(quantile)) * len(sorted_values)), 1)
            for quantile in QUANTILES
        )
        expected.append(
            (name, *(sorted_values[position - 1] for position in positions))
        )
    ranked_df = with_positions(
        make_df(spark, "name STRING, n BIGINT", rows), ["name"], "n"
    )
    assert compute_percentiles(ranked_df) == expected


def test_skewed_group_is_split_across_tasks_when_all_values_are_equal(
    spark, no_broadcast
):
    df = spark.range(16_000, numPartitions=16).selectExpr(
        "'hot' AS name", "id DIV 16000 AS n"
    )
    ranked_df = with_positions(df, ["name"], "n")
    assert values(ranked_df, "value_position") == list(range(1, 16_001))
    file_row_counts = (
        pq.read_metadata(file).num_rows for file in ranked_df.inputFiles()
    )
    assert max(file_row_counts) <= 4000
    assert compute_percentiles(with_positions(df.filter("n > 0"), ["name"], "n")) == []
