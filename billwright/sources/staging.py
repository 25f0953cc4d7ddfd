"""Staged copies for crash-safe table rewrites.

Each rewrite stages its rows in a new directory. A copy is *pending* from approval until it is
settled, meaning published or superseded by a later rewrite. Recovery uses only pending copies, so
it never publishes rejected, partially written or stale data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from billwright.sources import files

# Overwrite modes for a staged copy, as values of Spark's partitionOverwriteMode.
WHOLE_TABLE, OWN_PARTITIONS = "static", "dynamic"


@dataclass(frozen=True)
class StagedCopy:
    """The staging directory for one rewrite, with empty marker files that track its status."""

    spark: SparkSession
    folder: str

    def approve(self, overwrite_mode: str) -> None:
        """Mark the copy as complete, validated and ready to publish with ``overwrite_mode``."""
        files.touch(self.spark, f"{self.folder}/_APPROVED_{overwrite_mode}")

    def settle(self) -> None:
        """Mark the copy as no longer eligible for publishing."""
        files.touch(self.spark, f"{self.folder}/_SETTLED")

    def pending_scope(self) -> str | None:
        """Return the approved overwrite mode, or ``None`` if the copy is not pending."""
        marker = next(files.list_names(self.spark, self.folder, "_APPROVED_*"), None)
        if marker is None or files.exists(self.spark, f"{self.folder}/_SETTLED"):
            return None
        return marker.removeprefix("_APPROVED_")


@contextmanager
def new_copy(spark: SparkSession, parent: str) -> Iterator[StagedCopy]:
    """Yield a new staged copy and delete it on exit, unless a failure leaves it pending."""
    staged_copy = StagedCopy(spark, f"{parent}/rewrite-{uuid4().hex}")
    try:
        yield staged_copy
    finally:
        if not staged_copy.pending_scope():
            files.remove(spark, staged_copy.folder)


def list_pending_copies(spark: SparkSession, parent: str) -> list[StagedCopy]:
    """Return the pending copies left by interrupted rewrites."""
    names = files.list_names(spark, parent, "rewrite-*")
    staged_copies = (StagedCopy(spark, f"{parent}/{name}") for name in names)
    return [staged_copy for staged_copy in staged_copies if staged_copy.pending_scope()]
