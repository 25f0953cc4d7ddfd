"""Fixture for writing small synthetic corpus tables to a temporary directory."""

import pytest

from tests.building import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


@pytest.fixture
def corpus_folder(spark, tmp_path):
    """Provide a function that writes all tables (empty by default) and returns their directory."""

    def write_tables(**tables) -> str:
        for name, schema in SCHEMAS.items():
            data = tables.get(name, [])
            data = make_df(spark, schema, data) if isinstance(data, list) else data
            data.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
