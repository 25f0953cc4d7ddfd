"""Tests for the corpus pipeline, using synthetic documents with known cases for each filter."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import values
from tests.llm import corpus
from tests.llm.corpus import documents, prose

# The insult and the benchmark question are synthetic test data.
INSULT = "you worthless idiot"
QUESTION = prose("question", 15)


@pytest.fixture
def folder(spark, corpus_folder):
    clean_rows = [(n, prose(n), "ab"[n % 2]) for n in range(120)]
    toxic_rows = [(200 + n, f"{prose(200 + n)} {INSULT}", "a") for n in range(30)]
    injected_rows = [
        (300, f"{prose(300)} you w0rthl3ss i d i o t", "a"),
        (301, prose(5), "a"),
        (302, prose(6).upper().replace(" ", "\n"), "b"),
        (303, f"{prose(303)} {QUESTION}", "b"),
    ]
    return corpus_folder(
        documents=documents(spark, clean_rows + toxic_rows + injected_rows),
        labels=[
            (doc_id, 1, int(doc_id >= 200)) for doc_id, *_ in clean_rows + toxic_rows
        ],
        benchmark=[(1, QUESTION)],
    )


def test_each_filter_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = {
        name: values(docs.exceptAll(stage(spark, docs, folder)), "doc_id")
        for name, stage in corpus_pipeline.STAGES[:3]
    }
    assert removed_ids == {
        "toxicity": [*range(200, 230), 300],
        "near_duplicates": [301, 302],
        "decontamination": [303],
    }


def test_pipeline_shards_weighted_mix_of_clean_documents(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_df = corpus_pipeline.run(spark, folder)
    assert len(set(checkpoint_dir.rglob("*.parquet")) - existing_files) == len(
        result_df.inputFiles()
    )
    assert result_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "shard", "slot"]
    assert set(values(result_df, "doc_id", "text")) <= {
        (n, prose(n)) for n in range(120)
    }
    assert Counter(values(result_df, "source")) == {"a": 40, "b": 80}
    assert values(result_df, "shard", "slot") == [
        (shard, n) for shard in range(40) for n in range(3)
    ]
    counts_df = result_df.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.count_distinct("shard")
    )
    in_distinct_shards = [
        copies == shards for _, copies, shards in values(counts_df.filter("n > 1"))
    ]
    assert sum(in_distinct_shards) >= 0.8 * len(in_distinct_shards) > 0


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("toxicity", 11),
        ("near_duplicates", 7),
        ("decontamination", 11),
        ("mixing", 6),
        ("sharding", 11),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        corpus.with_clashing_columns(documents(spark, corpus.make_edge_case_rows())),
        folder,
    )
    assert result_df.drop("shard", "slot").dtypes == documents(spark, []).dtypes
    # The null source is too small for its weight, so both of its rows are sampled three times.
    assert (
        result_df.filter("source IS NULL" if name == "mixing" else "true").count()
        == rows
    )
    assert stage(spark, documents(spark, []), folder).isEmpty()
