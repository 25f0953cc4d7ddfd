"""Tests for the generic relational operators, including their behavior under key skew."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from billwright.operators import relational
from billwright.operators.joins import fits_broadcast, lookup_join
from billwright.sources.scratch import materialize
from tests.building import make_df, physical_plan, settings, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates with key 0."""
    return spark.range(0, 60_000, 1, 24).selectExpr("IF(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    facts_df = make_df(
        spark, "key BIGINT, n INT", [(1, 0)] * 30 + [(None, 1)] * 20 + [(2, 2), (3, 3)]
    )
    lookup_df = make_df(
        spark, "key INT, name STRING", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    expected = values(facts_df.join(lookup_df, "key", how))
    assert values(lookup_join(facts_df, lookup_df, ["key"], how)) == expected


@pytest.mark.parametrize("hot_rows", ["copies in many files", "distinct in one file"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, skewed, hot_rows
):
    if hot_rows == "distinct in one file":
        skewed = spark.range(0, 60_000, 1, 1).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "id"
        )

    def get_max_partition_fraction(df):
        return max(values(df.groupBy(F.spark_partition_id()).count(), "count")) / 60_000

    lookup_df = spark.range(60_000).toDF("key")
    spark_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
        assert get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.1


def test_salted_join_is_correct_after_shuffle_output_loss(spark, no_broadcast):
    facts_df = (
        spark.range(6000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
        .repartition(5, "id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_iter = lookup_join(
            facts_df, spark.range(6000).toDF("key"), ["key"]
        ).toLocalIterator()
        first_half = list(islice(row_iter, 3000))
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(row.id for row in [*first_half, *row_iter]) == list(range(6000))


def test_broadcast_requires_sources_of_known_small_size(spark):
    small_df = spark.range(1000)
    assert fits_broadcast(small_df.join(small_df, "id").join(small_df, "id"))
    assert not fits_broadcast(spark.range(10**9).filter("id < 5"))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id INT")
    )


def test_broadcast_check_uses_in_memory_size_not_file_size(spark):
    nested_expr = "map(id, array(struct(array(repeat('x', 2000))))) AS nested"
    wide_df = materialize(
        spark.range(0, 5000, 1, 1).selectExpr("xxhash64(id) AS id", nested_expr)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(wide_df.select("id")) and not fits_broadcast(wide_df)
        assert "Broadcast" not in physical_plan(
            lookup_join(spark.range(10**6), wide_df, ["id"])
        )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(relational.get_top_k_per_key(skewed, ["key"], ["key"], 100))
    assert "100, Partial" in plan[plan.index("Exchange") :]


def test_top_k_is_exact_above_window_group_limit_threshold(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("id % 2 AS key", "id")
    ranked_df = relational.get_top_k_per_key(df, ["key"], ["-id"], 1200)
    expected = [(rank, 9000 - 2 * rank) for rank in range(1, 1201)]
    assert values(ranked_df.filter("key = 0"), "row_rank", "id") == expected


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    versions_df = make_df(spark, "key STRING, time INT, value STRING", rows)
    latest_df = relational.get_latest_per_key(versions_df, ["key"], ["time"])
    assert values(latest_df) == [(None, 1, "y"), ("a", 2, None)]


def test_duplicates_are_numbered_without_gaps_across_blocks(spark):
    numbered_df = relational.number_duplicates(
        spark.range(250_001).selectExpr("least(id, 1) AS key")
    )
    summary_df = numbered_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy_number"), F.max("copy_number")
    )
    assert values(summary_df) == [(0, 1, 1, 1), (1, 250_000, 250_000, 250_000)]
    assert (
        max(values(numbered_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 250_000
    )


def test_grand_total_is_always_present_and_distinct_from_groups(spark):
    def compute_totals(rows):
        groups_df = make_df(spark, "kind STRING, n BIGINT", rows)
        return values(relational.with_grand_total(groups_df, "kind", "kind"))

    assert compute_totals([]) == [("all", "ALL", 0)]
    assert compute_totals([("ALL", 1), ("x", 2)]) == [
        ("all", "ALL", 3),
        ("kind", "ALL", 1),
        ("kind", "x", 2),
    ]
