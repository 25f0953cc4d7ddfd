"""Weighted source mixing with a cap on how often any document is repeated."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.llm.frames import checkpoint, pack_rows, with_global_rank, unpack_rows
from billwright.operators.joins import lookup_join

WORD_COUNT = r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS BIGINT)"

_DRAW_BITS = 62
# Low bits of the ``draw`` hash to ignore in each pass, from a whole source down to one document.
_NARROWING = (_DRAW_BITS, 54, 46, 0)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size: str = WORD_COUNT,
) -> DataFrame:
    """Compute each document's repeat count for a mix of ``total`` size (default: the corpus size).

    ``docs`` needs a ``source`` column, and ``weights`` needs ``source`` and ``weight``. The total
    is allocated by weight, with each source capped at ``max_epochs`` times its size and any excess
    redistributed to the others. A source is repeated for as many full epochs as fit its target, and
    the remainder is filled with its first documents in a pseudorandom order set by ``seed``. Each
    source is therefore within half a document of its target, and the result does not depend on
    partitioning.

    Adds ``size`` (a SQL expression, word count by default), ``source_size``, the source's
    ``target`` and ``repeats``. Use :func:`repeat_documents` to expand the result into the mix.

    Null text has size 0, and a null source is treated as a regular source. Sources with zero size
    or no positive weight get no repeats. Rows with the same id, text and source all count, and are
    sampled together as one document. Empty input returns an empty result.
    """
    if max_epochs < 1 or (total is not None and total < 0):
        raise ConfigurationError(
            "a mix needs max_epochs of 1 or more and a total of 0 or more"
        )
    rows = pack_rows(
        docs,
        source="struct(source)",
        size=f"coalesce({size}, 0)",
        draw=f"shiftrightunsigned(xxhash64({seed:d}, doc_id, text), {64 - _DRAW_BITS})",
    )
    doc_metadata = checkpoint(rows.drop("row"))
    source_weights = weights.groupBy(*aliased_columns(source="struct(source)")).agg(
        *aliased_columns(weight="sum(weight)")
    )
    sources = checkpoint(
        doc_metadata.groupBy("source")
        .agg(*aliased_columns(source_size="sum(size)"))
        .join(source_weights, "source", "left")
        .selectExpr(
            "source",
            "source_size",
            "greatest(CAST(weight AS DOUBLE), 0D) AS weight",
            f"{max_epochs:d}D * source_size AS cap",
        )
    )
    targets = water_fill(sources, total).selectExpr(
        "source",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS rest",
    )
    sampling_plan = checkpoint(
        targets.join(_partial_epoch_cutoffs(doc_metadata, targets), "source", "left")
    )
    repeats_expr = "CAST(epochs + IF(draw <= last_draw, 1, 0) AS INT) AS repeats"
    mixed = lookup_join(
        rows, sampling_plan, ["source"], profile=doc_metadata
    ).selectExpr("*", repeats_expr)
    return unpack_rows(mixed, "size", "source_size", "target", "repeats")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each row into ``repeats`` copies, numbered by a zero-based ``epoch``."""
    return mixed.filter("repeats > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, repeats - 1))")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    weight_literals = ", ".join(f"{weight}D" for weight in cycle)
    return with_global_rank(docs.select("source").distinct(), "source").selectExpr(
        "source",
        f"array({weight_literals})[CAST(rank % {len(cycle)} AS INT)] AS weight",
    )


def water_fill(sources: DataFrame, total: float | None) -> DataFrame:
    """Add each source's ``target``: its ``weight`` times a common level, limited to its ``cap``.

    Each pass clamps the sources that have reached their cap, then raises the level to allocate the
    remainder to the others. If the caps sum to less than the total, every target equals its cap.
    """
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            ((corpus_size if total is None else total) - capped_size) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            return sources.withColumn("target", F.least("cap", F.col("weight") * level))
        level = next_level


def _partial_epoch_cutoffs(doc_metadata: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the inclusive ``draw`` cutoff for each source that has a partial epoch.

    The hash range is split into 256 strata, and cumulative sums locate the one where the epoch
    ends. That stratum is split again, so only about 1/65,536 of a source's documents are sorted.
    """
    prefix_sum_expr = (
        "sum(size) OVER (PARTITION BY source ORDER BY stratum) - size AS before"
    )
    cutoffs = targets.filter("rest > 0").selectExpr(
        "source", "0L AS wider", "rest AS room"
    )
    for coarse_shift, fine_shift in pairwise(_NARROWING):
        stratified = doc_metadata.withColumn(
            "wider", F.shiftright("draw", coarse_shift)
        )
        cutoffs = checkpoint(
            lookup_join(stratified, cutoffs.drop("size"), ["source", "wider"])
            .groupBy(
                "source", "room", F.shiftright("draw", fine_shift).alias("stratum")
            )
            .agg(*aliased_columns(size="sum(size)"))
            .selectExpr("*", prefix_sum_expr)
            .filter("before < room AND room <= before + size")
            .selectExpr("source", "stratum AS wider", "room - before AS room", "size")
        )
    return cutoffs.selectExpr(
        "source", "IF(size / 2 <= room, wider, wider - 1) AS last_draw"
    )
