"""Tests for warehouse tables and scratch storage."""

from contextlib import contextmanager, nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from billwright.errors import ConfigurationError, DataQualityError, MissingInputError
from billwright.sources.scratch import materialize, new_scratch_path
from billwright.sources.tables import Table
from tests.building import make_df, physical_plan, values

SCHEMA = "month STRING, id BIGINT"
SPARK_ERRORS = (PySparkException, Py4JJavaError)
RAISE_ERROR_PREDICATE = "raise_error('a crash made up for the test ' || id) IS NULL"


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


def test_rewrites_expose_only_current_rows_and_do_not_accumulate_files(
    spark, warehouse, table
):
    table.replace(make_df(spark, SCHEMA, [("2025-01", 1)]), ["month"])
    assert table.replace(table.read().selectExpr("id + 1 AS next")) == 1
    file_count = len(list(Path(warehouse.folder).rglob("*.parquet")))
    for _ in range(2):
        table.update(lambda df: df.selectExpr("next + 1 AS next"))
    for df in (
        table.read(),
        spark.read.parquet(table.path),
        spark.sql(f"FROM {table.relation}"),
    ):
        assert (df.columns, values(df)) == (["next"], [4])
    assert len(list(Path(warehouse.folder).rglob("*.parquet"))) == file_count


@pytest.mark.parametrize("kind", ["string", "date", "int"])
def test_empty_table_preserves_schema(spark, table, kind):
    for _ in range(2):
        assert (
            table.replace(make_df(spark, f"part {kind}, id BIGINT", []), ["part"]) == 0
        )
        assert spark.read.parquet(table.path).dtypes == [
            ("id", "bigint"),
            ("part", kind),
        ]


def test_replace_rejects_directory_with_unrelated_files(spark, table):
    Path(table.path).mkdir(parents=True)
    Path(table.path, "notes.txt").write_text("not a table")
    with pytest.raises(ConfigurationError, match="other files"):
        table.replace(spark.range(1))
    assert Path(table.path, "notes.txt").exists()


@pytest.fixture
def crash_while_publishing(table, monkeypatch):
    """Return a context manager that fails writes to the table path after Spark clears the target."""

    def failing_write(self, df, path, layout, mode, scope="static"):
        if path != table.path:
            return original_write(self, df, path, layout, mode, scope)
        target_path = path if scope == "static" else f"{path}/month=2025-01"
        return original_write(
            self, df.filter(RAISE_ERROR_PREDICATE), target_path, layout, mode
        )

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patched, pytest.raises(SPARK_ERRORS):
            patched.setattr(Table, "_write", failing_write)
            yield

    original_write = Table._write
    return inject_failure


def reject(count):
    raise DataQualityError(f"{count} rows are too many")


@pytest.mark.parametrize("rewrite", ["whole table", "one partition"])
def test_next_write_recovers_interrupted_rewrite(
    spark, warehouse, table, crash_while_publishing, rewrite
):
    table.replace(make_df(spark, SCHEMA, [("2025-01", 1), ("2025-02", 2)]), ["month"])
    new_rows_df = make_df(spark, SCHEMA, [("2025-01", 3)])
    with crash_while_publishing():
        if rewrite == "whole table":
            table.update(new_rows_df.unionByName)
        else:
            table.merge_partitions(new_rows_df, DataFrame.unionByName)
    with pytest.raises(MissingInputError):
        warehouse.read("things")
    for row_id in (4, 5):
        warehouse.table("things").append(make_df(spark, SCHEMA, [("2025-01", row_id)]))
    assert values(warehouse.read("things"), "id") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("earlier", ["rejected", "finished", "interrupted"])
def test_failed_overwrite_does_not_restore_stale_staged_rows(
    spark, warehouse, table, crash_while_publishing, earlier
):
    table.replace(spark.range(1))
    context_by_outcome = {
        "rejected": lambda: pytest.raises(DataQualityError),
        "finished": nullcontext,
    }
    with context_by_outcome.get(earlier, crash_while_publishing)():
        table.replace(spark.range(2), check=reject if earlier == "rejected" else None)
    staged_files = list(Path(table.side_folder("staged")).rglob("*.parquet"))
    assert bool(staged_files) == (earlier == "interrupted")

    with pytest.raises(SPARK_ERRORS):
        table.overwrite(spark.range(3).filter(RAISE_ERROR_PREDICATE))
    with pytest.raises(MissingInputError):
        warehouse.table("things").append(spark.range(4))


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    table.create("month STRING, id BIGINT NOT NULL")
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(SPARK_ERRORS, match="required column `id`"):
        table.append(make_df(spark, SCHEMA, [("b", 2), ("b", None)]))
    with pytest.raises(DataQualityError):
        table.replace(make_df(spark, SCHEMA, [("c", 3)]), check=reject)
    with pytest.raises(SPARK_ERRORS):
        table.replace(spark.range(3).selectExpr("1 DIV id AS id"))
    assert values(table.read()) == [("a", 1)]


def test_added_columns_are_null_in_older_rows(spark, table):
    table.create("id BIGINT")
    table.append(make_df(spark, SCHEMA, [("dropped", 1)]))
    for _ in range(2):
        table.create("month STRING NOT NULL, id BIGINT")
    table.append(make_df(spark, SCHEMA, [("kept", 2)]))
    assert values(table.read()) == [(1, None), (2, "kept")]


def test_insert_new_leaves_existing_rows_unchanged(spark, table):
    table.create(SCHEMA)
    assert table.insert_new(make_df(spark, SCHEMA, [("old", 1)]), ["id"]) == 1
    assert (
        table.insert_new(make_df(spark, SCHEMA, [("new", 1), ("new", 2)]), ["id"]) == 1
    )
    assert table.compact() == 2
    assert values(table.read()) == [("new", 2), ("old", 1)]
    assert len(table.read().inputFiles()) == 1


def test_merge_rewrites_only_affected_partitions(spark, table):
    rows = [("2025-01", 1), ("2025-02", 2), (None, 3)]
    table.replace(make_df(spark, SCHEMA, rows), ["month"])
    files_before = set(table.read().inputFiles())
    changes = [("2025-02", 4), (None, 5), ("2025-03", 6)]
    table.merge_partitions(make_df(spark, SCHEMA, changes), DataFrame.unionByName)

    assert set(values(table.read(), "month", "id")) == {*rows, *changes}
    unchanged_files = files_before & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["month=2025-01"]
    assert "PartitionFilters: [isnotnull(month" in physical_plan(
        table.read().filter("month = 'x'")
    )


def test_merge_can_delete_all_rows_in_partition(spark, table):
    table.replace(make_df(spark, SCHEMA, [("2025-01", 1), ("2025-02", 2)]), ["month"])
    for month, remaining_ids in [("2025-01", [2]), ("2025-02", [])]:
        table.merge_partitions(
            make_df(spark, SCHEMA, [(month, 0)]), lambda df, _: df.limit(0)
        )
        assert values(spark.read.parquet(table.path), "id") == remaining_ids


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_append_batch_is_atomic_and_idempotent(spark, table):
    table.create("id BIGINT, batch_id BIGINT", ["batch_id"])
    batch_df = spark.range(0, 8, 1, 4)
    with pytest.raises(SPARK_ERRORS):
        table.append_batch(batch_df.filter(f"id < 7 OR {RAISE_ERROR_PREDICATE}"), 0)
    assert table.read().isEmpty()
    assert table.append_batch(batch_df, 0)
    assert not table.append_batch(batch_df, 0)
    assert table.append_batch(batch_df.filter("id < 0"), 1)
    assert values(table.read()) == [(n, 0) for n in range(8)]
    assert values(table.batch_before(2), "id") == list(range(8))
    assert not list(Path(table.side_folder("staged")).glob("*"))
