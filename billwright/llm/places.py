"""Bitmap filtering of wide rows, using row ids selected from a few narrow columns.

Each materialized row gets a row id, ``place``. The selected ids are joined back as bitmaps, one per
bucket of 32,768 consecutive ids, so text and payload columns are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.llm.frames import checkpoint
from billwright.operators.joins import fits_broadcast, get_shuffle_partitions
from billwright.sources.scratch import materialize, materialize_bucketed

_BITMAP_BUCKET = "bitmap_bucket_number(place)"
_BIT_POSITION = "INT(bitmap_bit_position(place))"
_BITMAP_BYTE = (
    f"INT(conv(hex(substring(_bitmap, shiftright({_BIT_POSITION}, 3) + 1, 1)), 16, 10))"
)
_IS_MARKED = f"_lot = _marked_lot AND getbit({_BITMAP_BYTE}, {_BIT_POSITION} % 8) = 1"


def store_with_row_ids(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space, giving every row, including duplicates, a unique ``place`` id."""
    return materialize(
        rows.withColumn("place", F.monotonically_increasing_id()), "zstd"
    )


def keep_marked_rows(stored_rows: DataFrame, marked_ids: DataFrame) -> DataFrame:
    """Return the ``stored_rows`` whose ``place`` is in ``marked_ids``."""
    return _join_bitmaps(stored_rows, marked_ids, "left_semi")


def drop_marked_rows(stored_rows: DataFrame, marked_ids: DataFrame) -> DataFrame:
    """Return the ``stored_rows`` whose ``place`` is not in ``marked_ids``."""
    return _join_bitmaps(stored_rows, marked_ids, "left_anti")


def _join_bitmaps(stored_rows: DataFrame, marked_ids: DataFrame, how: str) -> DataFrame:
    """Broadcast join the bitmaps if they fit; otherwise hash join to a bucketed copy of the rows."""
    bitmaps = checkpoint(
        marked_ids.groupBy(*aliased_columns(_marked_lot=_BITMAP_BUCKET)).agg(
            *aliased_columns(_bitmap=f"bitmap_construct_agg({_BIT_POSITION})")
        )
    )
    rows = stored_rows.withColumn("_lot", F.expr(_BITMAP_BUCKET))
    if fits_broadcast(bitmaps):
        bitmaps = F.broadcast(bitmaps)
    else:
        rows = materialize_bucketed(rows, "_lot", get_shuffle_partitions(rows))
        bitmaps = bitmaps.hint("shuffle_hash")
    return rows.join(bitmaps, F.expr(_IS_MARKED), how).drop("_lot")
