"""FAQ search queries."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators.search import hybrid
from billwright.sources.inputs import Inputs
from billwright.sources.tables import create_scratch_warehouse

EMBEDDING_DIMENSIONS = 64


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents for each query by combined keyword and vector rank.

    Embeddings are joined to documents and queries by id, where available.
    """
    inputs = Inputs(spark, data_dir)
    documents = inputs.read("documents").filter("text IS NOT NULL")
    queries = _read_benchmark_queries(inputs)
    embeddings = inputs.read("embeddings")

    def join_embeddings(df: DataFrame, join_key: str) -> DataFrame:
        # Deduplicating ids lets Spark eliminate this join for keyword search, which needs no vector.
        unique_embeddings = embeddings.withColumnRenamed(
            "vec_id", join_key
        ).dropDuplicates([join_key])
        return df.join(unique_embeddings, join_key, "left")

    return hybrid.hybrid_search(
        join_embeddings(documents, "doc_id"),
        join_embeddings(queries, "query_id"),
        EMBEDDING_DIMENSIONS,
    )


def _read_benchmark_queries(inputs: Inputs) -> DataFrame:
    return inputs.read("benchmark").selectExpr("item_id AS query_id", "text")
