"""Tests for scratch scope cleanup and bucketed DataFrames that join without being shuffled."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from billwright.session import run_concurrently
from billwright.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_step,
    scratch_scope,
)
from tests.building import shuffled_columns, values


def is_stored(rows):
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_scope_cleans_up_only_its_own_files(spark):
    def materialize_range():
        return materialize(spark.range(3))

    unscoped_df = materialize_range()
    with scratch_scope(spark):
        outer_df = materialize_range()
        with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
            inner_dfs = [
                materialize_range(),
                *run_concurrently(spark, materialize_range, materialize_range),
            ]
            other_job_df = pool.submit(materialize_range).result()
        assert is_stored(outer_df) and not any(map(is_stored, inner_dfs))
    assert not is_stored(outer_df)
    assert (
        values(unscoped_df)
        == values(other_job_df)
        == values(materialize_range())
        == [0, 1, 2]
    )


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(LookupError), scratch_scope(spark):
        materialized_df = materialize(spark.range(3))
        raise LookupError
    assert not is_stored(materialized_df)


def test_materialize_step_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert values(materialize_step(spark, step)) == [0, 2, 4]
    assert not is_stored(intermediate_dfs[0])


def test_bucketed_side_joins_without_shuffle_and_leaves_no_catalog_table(
    spark, no_broadcast
):
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        spark.range(40).selectExpr("id DIV 10 AS key", "id"), "key", 3
    )
    joined_df = bucketed_df.join(spark.range(1, 3).toDF("key"), "key")
    assert shuffled_columns(joined_df) == {"key"}
    assert values(joined_df, "id") == list(range(10, 30))
    assert spark.catalog.listTables() == tables_before
