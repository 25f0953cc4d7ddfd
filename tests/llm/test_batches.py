"""Test passing texts to vectorized code in size-bounded batches."""

import pyarrow as pa

from billwright.llm.batches import SLICE_BYTES, limit_arrow_batch_size, iter_text_slices
from tests.building import settings, values

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_end_once_byte_limit_is_reached_without_splitting_texts():
    texts = pa.array(["abc", None, "defg", "h" * 20, "", "i"])
    slices = [text_slice.to_pylist() for text_slice in iter_text_slices(texts, 5)]
    assert slices == [["abc", "", "defg"], ["h" * 20], ["", "i"]]


def test_arrow_batches_are_limited_to_about_one_slice(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    limit_arrow_batch_size(spark)
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        f"repeat('x', {SLICE_BYTES // 10})"
    )
    counts = values(texts_df.mapInArrow(count_rows, "rows BIGINT"))
    assert sum(counts) == 100 and max(counts) <= 11


def test_preserves_session_configured_batch_size(spark):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "12345"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
