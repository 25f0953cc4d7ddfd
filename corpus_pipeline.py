"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the previous stage's output and the directory containing the labels and benchmark.
Stages read only ``DOCUMENT_COLUMNS`` and drop all other columns, regardless of name. Any column may
be null, texts may be of any length, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from billwright.llm.frames import checkpoint, checkpoint_step
from billwright.llm.places import keep_marked_rows, store_with_row_ids
from billwright.operators.joins import lookup_join
from billwright.operators.relational import number_duplicates
from billwright.session import build_session
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    The model is trained on the documents in ``sf_dir``, which the labels refer to. Null and empty
    texts are kept, and duplicate rows are kept or dropped together.
    """
    model = queries.toxicity_model(spark, sf_dir)
    scored_df = toxicity.score_toxicity(docs.select(DOCUMENT_COLUMNS), model)
    return scored_df.filter("score < 0.5").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all null and blank texts.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_BIT_DISTANCE,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        Inputs(spark, sf_dir).read_as_stored("benchmark"),
        window=queries.BENCHMARK_WINDOW,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times.

    Null is treated as its own source, and sources with no words are dropped. Duplicate rows all
    count and are sampled together. A seeded hash selects the documents for a partial epoch.
    """
    mixed_df = queries.mix_documents(docs.select(DOCUMENT_COLUMNS))
    return mixing.repeat_documents(mixed_df).select(DOCUMENT_COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` pair to every row, including null and duplicate rows.

    Each duplicate gets its own position on the hash ring so that a trainer does not read the copies
    consecutively. Distinct rows with the same text are ordered by ID. Rows are sharded with a digest
    in place of their text, and each distinct text is transferred once, when it is joined back.
    """
    digest_expr = "coalesce(sha2(text, 256), '') AS digest"
    stored_df = store_with_row_ids(docs.selectExpr(*DOCUMENT_COLUMNS, digest_expr))
    numbered_df = number_duplicates(stored_df.drop("text", "place"))
    keyed_df = numbered_df.withColumn("key", F.xxhash64("digest", "copy_number"))
    assigned_df = checkpoint(sharding.assign_shards(keyed_df, queries.SHARDS, "key"))
    distinct_texts_df = keep_marked_rows(
        stored_df, stored_df.groupBy("digest").agg(F.min("place").alias("place"))
    )
    joined_df = lookup_join(
        assigned_df, distinct_texts_df.select("digest", "text"), ["digest"]
    )
    return joined_df.select(*DOCUMENT_COLUMNS, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    Once a stage is checkpointed, its intermediate data and the previous checkpoint are released.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return Inputs(spark, sf_dir).read_as_stored("documents")
        _, stage_fn = STAGES[num_stages - 1]
        return checkpoint_step(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        sharding.write_shards(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()
