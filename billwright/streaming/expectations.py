"""Named data quality checks on streaming usage. Failing events are dropped and counted."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.functions.dates import month_key, utc_date
from billwright.operators.joins import lookup_join
from billwright.sources.schemas import create_literal_df
from billwright.sources.tables import Warehouse
from billwright.streaming.dimensions import DimensionLoader
from billwright.streaming.runner import StreamConfig, start

CHECKED_USAGE = "checked_usage"
CHECK_COUNTS = "usage_check_counts"

# Each rule is a SQL predicate over the event columns and the device's customer_id.
USAGE_RULES = {
    "device_present": "device_id IS NOT NULL",
    "customer_known": "customer_id IS NOT NULL",
}
_COUNTS_SCHEMA = """
    received_month STRING, rule_name STRING, checked_rows BIGINT, failed_rows BIGINT,
    kept_rows BIGINT, batch_id BIGINT
"""

# _outcome packs the arrival month into the high bits and a failed-rule bitmask into the low bits.
_RULE_BITS = 32
_NULL_MONTH_SENTINEL = 2**30
_PASSED_PREDICATE = f"(_outcome & {2**_RULE_BITS - 1}) = 0"
# Observed metrics cannot be grouped, but a frequency sketch is exact while under capacity.
_OBSERVED_OUTCOMES = 1000


def start_usage_checks(
    events: DataFrame,
    customers: DimensionLoader,
    warehouse: Warehouse,
    config: StreamConfig = StreamConfig(),
    rules: Mapping[str, str] = USAGE_RULES,
) -> StreamingQuery:
    """Append events that pass every rule to ``checked_usage`` and count the failures.

    A rule that evaluates to null counts as failed. Counts are collected as observed metrics during
    the write. A micro-batch is rescanned only if it has too many distinct outcomes for the sketch,
    or after a crash between writing its events and its counts. Both tables store the batch ID.
    """
    if not 1 <= len(rules) <= _RULE_BITS:
        raise ConfigurationError(f"a stream needs from 1 to {_RULE_BITS} rules")
    valid_table = warehouse.table(CHECKED_USAGE)
    counts_table = warehouse.table(CHECK_COUNTS)
    valid_table.create(events.selectExpr("*", "0L AS batch_id").schema, ["batch_id"])
    counts_table.create(_COUNTS_SCHEMA, ["batch_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers_df = customers().select("device_id", "customer_id")
        joined_df = lookup_join(batch_df, customers_df, ["device_id"], "left")
        evaluated_df = joined_df.select("*", *aliased_columns(_outcome=_outcome(rules)))
        metrics = Observation()
        sketch = (
            f"approx_top_k(_outcome, {_OBSERVED_OUTCOMES}, {4 * _OBSERVED_OUTCOMES})"
        )
        observed_df = evaluated_df.observe(
            metrics, *aliased_columns(events="count(*)", tally=f"to_json({sketch})")
        )
        outcome_counts_df = evaluated_df.groupBy("_outcome").count()
        if valid_table.append_batch(
            observed_df.filter(_PASSED_PREDICATE).select(*batch_df.columns), batch_id
        ):
            observed_counts = [
                (entry["item"], entry["count"])
                for entry in json.loads(metrics.get["tally"])
            ]
            if sum(count for _, count in observed_counts) == metrics.get["events"]:
                outcome_counts_df = create_literal_df(
                    warehouse.spark, observed_counts, outcome_counts_df.schema
                ).coalesce(1)
        counts_table.append_batch(
            _aggregate_rule_counts(outcome_counts_df, rules), batch_id
        )

    return start(events.writeStream.foreachBatch(write_batch), valid_table, config)


def read_check_totals(warehouse: Warehouse) -> DataFrame:
    """Sum the check counts of all micro-batches by arrival month and rule."""
    sum_exprs = {
        name: f"sum({name})" for name in ("checked_rows", "failed_rows", "kept_rows")
    }
    return (
        warehouse.read(CHECK_COUNTS)
        .groupBy("received_month", "rule_name")
        .agg(*aliased_columns(**sum_exprs))
    )


def _outcome(rules: Mapping[str, str]) -> str:
    month = f"coalesce(unix_date(trunc({utc_date('received_at')}, 'MM')), {_NULL_MONTH_SENTINEL})"
    failure_bits = (
        f"IF({condition}, 0, {2**bit}L)" for bit, condition in enumerate(rules.values())
    )
    return " + ".join([f"{month} * {2**_RULE_BITS}L", *failure_bits])


def _aggregate_rule_counts(tally: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Aggregate per-outcome counts into checked, failed and kept rows by month and rule."""
    month = month_key(
        f"date_from_unix_date(nullif(_outcome >> {_RULE_BITS}, {_NULL_MONTH_SENTINEL}))"
    )
    return (
        tally.select("*", F.posexplode(F.lit(list(rules))).alias("bit", "rule_name"))
        .groupBy(*aliased_columns(received_month=month), "rule_name")
        .agg(
            *aliased_columns(
                checked_rows="sum(count)",
                failed_rows="sum(count * getbit(_outcome, bit))",
                kept_rows=f"sum(IF({_PASSED_PREDICATE}, count, 0))",
            )
        )
    )
