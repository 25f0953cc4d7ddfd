"""Hybrid keyword and vector search."""

from pyspark.sql import DataFrame

from billwright.operators.search.keywords import keyword_search
from billwright.operators.search.ranking import fuse_rankings
from billwright.operators.search.vectors import exact_search
from billwright.session import run_concurrently


def hybrid_search(
    entries: DataFrame,
    questions: DataFrame,
    dimensions: int,
    k: int = 5,
    num_candidates: int = 100,
) -> DataFrame:
    """Return the top ``k`` entries per question by fusing the keyword and vector rankings.

    Both inputs have an id, a ``text`` and an ``embedding`` column. Rows without a valid embedding
    are matched by keyword search only.
    """
    keyword_results, vector_results = run_concurrently(
        entries.sparkSession,
        lambda: keyword_search(entries, questions, num_candidates),
        lambda: exact_search(entries, questions, dimensions, num_candidates),
    )
    return fuse_rankings(keyword_results, vector_results, k)
