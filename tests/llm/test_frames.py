"""Test the shared helpers for global ranking, checkpointing and connected components."""

from random import Random

from billwright.llm.components import connected_components
from billwright.llm.frames import checkpoint, with_global_rank
from tests.building import make_df, settings, values
from tests.llm.graphs import groups_of, partition

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranks_are_contiguous_and_skewed_key_is_split_across_partitions(spark):
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "IF(id % 2 = 0, 7, nullif(id % 999, 5)) AS key"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_global_rank(df, "key")
    ranks, keys = zip(*values(ranked_df, "rank", "key"), strict=True)
    assert ranks == tuple(range(3000))
    assert list(keys) == sorted(keys, key=lambda key: (key is None, key))
    rows_per_file = [
        spark.read.parquet(file).count() for file in ranked_df.inputFiles()
    ]
    assert max(rows_per_file) < 750


def test_checkpoint_writes_to_shared_storage_and_preserves_config(spark):
    original = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    checkpoint_df = checkpoint(spark.range(10).groupBy("id").count())
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in checkpoint_df.inputFiles()
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original
    )


def test_connected_components_match_reference(spark, either_join):
    rng = Random(1)
    chain = [(n, n + 1) for n in range(40)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(80)
    ]
    edges = [(src, dst) for src, dst in chain + star + random_edges if src != dst]
    ignored_edges = [(5000, 5000), (5001, None), (None, None), *edges[:5]]
    node_labels = values(
        connected_components(
            make_df(spark, "x BIGINT, y BIGINT", edges + ignored_edges)
        )
    )
    assert partition(node_labels) == groups_of(
        {node for edge in edges for node in edge}, edges
    )


def test_graph_without_edges_has_no_components(spark):
    components_df = connected_components(make_df(spark, "x STRING, y STRING", []))
    assert components_df.columns == ["node", "component"] and components_df.isEmpty()
