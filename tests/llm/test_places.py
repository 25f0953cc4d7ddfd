"""Tests for filtering materialized rows by row ID."""

from billwright.llm.places import drop_marked_rows, keep_marked_rows, store_with_row_ids
from tests.building import shuffled_columns, values


def test_filters_marked_rows_across_buckets_without_shuffling_text(spark, either_join):
    df = spark.range(0, 70_000, 1, 2).selectExpr("id", "string(id) AS text")
    stored_df = store_with_row_ids(df)
    marked_df = stored_df.filter("id % 7 = 0 OR id BETWEEN 32760 AND 32775")
    expected = {n for n in range(70_000) if n % 7 == 0 or 32760 <= n <= 32775}
    matched_df = keep_marked_rows(stored_df, marked_df.union(marked_df))
    unmatched_df = drop_marked_rows(stored_df, marked_df)
    assert values(matched_df, "id") == sorted(expected)
    assert values(unmatched_df, "id") == sorted(set(range(70_000)) - expected)
    assert matched_df.columns == unmatched_df.columns == ["id", "text", "place"]
    assert "text" not in shuffled_columns(matched_df) | shuffled_columns(unmatched_df)


def test_duplicate_rows_get_distinct_ids_and_marked_set_may_be_empty(
    spark, either_join
):
    stored_df = store_with_row_ids(spark.range(5).selectExpr("'same' AS text"))
    assert (
        drop_marked_rows(stored_df, stored_df.selectExpr("min(place) AS place")).count()
        == 4
    )
    assert drop_marked_rows(stored_df, stored_df.limit(0)).count() == 5
    assert keep_marked_rows(stored_df, stored_df.limit(0)).isEmpty()
