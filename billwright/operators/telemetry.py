"""Cost, reliability and latency metrics for the data platform that runs the billing jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import DateWindow, utc_date, utc_hour
from billwright.functions.money import ratio, rounded_percent
from billwright.operators.joins import lookup_join
from billwright.operators.percentiles import percentile_expr, with_positions
from billwright.operators.relational import get_latest_per_key

BILLING_JOBS = ("billing_anomaly_scan", "billing_assistant")

_LATENCY_PERCENTILE_EXPRS = {
    f"p{p}_duration_ms": percentile_expr("total_duration_ms", p / 100)
    for p in (50, 95, 99)
}
_RUN_ORDER_KEY = "struct(start_time, run_id)"
_USAGE_AGG_EXPRS = {
    "compute_units": "CAST(sum(compute_units) AS DECIMAL(28, 6))",
    "estimated_cost_usd": "CAST(sum(estimated_cost_usd) AS DECIMAL(28, 8))",
}


def filter_log_window(
    log_df: DataFrame,
    timestamp_col: str,
    window: DateWindow,
    tenant_id: str | None = None,
) -> DataFrame:
    """Filter a platform log to the date window and, optionally, to one tenant."""
    filtered_df = log_df.filter(window.has_instant(timestamp_col))
    return (
        filtered_df
        if tenant_id is None
        else filtered_df.filter(F.col("tenant_id") == tenant_id)
    )


def extract_compute_records(
    usage: DataFrame, window: DateWindow, tenant_id: str | None = None
) -> DataFrame:
    """Flatten the metered usage in the window and deduplicate it by ``record_id``."""
    flattened_df = filter_log_window(
        usage, "usage_start_time", window, tenant_id
    ).selectExpr(
        "record_id",
        "tenant_id",
        f"{utc_date('usage_start_time')} AS usage_date",
        "usage_start_time",
        "usage_end_time",
        "sku_name",
        "usage_quantity",
        "usage_unit",
        "billing_origin_product",
        "usage_metadata.job_id",
        "usage_metadata.cluster_id",
        "usage_metadata.endpoint_name",
        "usage_metadata.warehouse_id",
        "usage_type",
    )
    return flattened_df.dropDuplicates(["record_id"])


def extract_job_entries(timeline: DataFrame, tenant_id: str | None = None) -> DataFrame:
    """Extract job names and creators from a run timeline, timestamped by ``named_at``."""
    entries = (
        timeline
        if tenant_id is None
        else timeline.filter(F.col("tenant_id") == tenant_id)
    )
    return entries.filter("job_name IS NOT NULL").selectExpr(
        "job_id",
        "job_name",
        "creator_user_name",
        "period_start_time AS named_at",
        "run_id",
    )


def get_latest_job_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each job."""
    return get_latest_per_key(entries, ["job_id"], ["named_at", "run_id"])


def extract_job_runs(
    timeline: DataFrame,
    window: DateWindow,
    tenant_id: str | None = None,
    jobs: DataFrame | None = None,
) -> DataFrame:
    """Return each job run's latest period in the window, with the job's current name and creator.

    Job metadata comes from ``jobs`` (one row per job) if given, otherwise from the full timeline.
    """
    if jobs is None:
        jobs = get_latest_job_entries(extract_job_entries(timeline))
    run_periods = filter_log_window(
        timeline, "period_start_time", window, tenant_id
    ).selectExpr(
        "run_id",
        "tenant_id",
        "job_id",
        "run_name",
        "run_type",
        "trigger_type",
        "period_start_time AS start_time",
        "period_end_time AS end_time",
        "result_state",
        "run_duration_seconds / 60 AS run_duration_minutes",
    )
    runs = get_latest_per_key(run_periods, ["run_id"], ["start_time"])
    job_metadata = jobs.select("job_id", "job_name", "creator_user_name")
    return lookup_join(runs, job_metadata, ["job_id"], "left", profile=run_periods)


def extract_warehouse_statements(
    query_history: DataFrame,
    window: DateWindow,
    tenant_id: str | None = None,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Flatten and deduplicate SQL warehouse statements in the window, optionally for one warehouse."""
    flattened_df = filter_log_window(
        query_history, "start_time", window, tenant_id
    ).selectExpr(
        "statement_id",
        "tenant_id",
        "compute.warehouse_id",
        "execution_status",
        "statement_type",
        "total_duration_ms",
        "execution_duration_ms",
        "waiting_at_capacity_duration_ms AS waiting_at_capacity_ms",
        "read_rows",
        "produced_rows",
        "start_time",
        "end_time",
        "client_application",
    )
    warehouse_col = F.col("warehouse_id")
    matches_warehouse = (
        warehouse_col.isNotNull()
        if warehouse_id is None
        else warehouse_col == warehouse_id
    )
    return flattened_df.filter(matches_warehouse).dropDuplicates(["statement_id"])


def aggregate_daily_compute_usage(records: DataFrame) -> DataFrame:
    """Sum compute units per day, SKU, usage type and resource."""
    return records.groupBy(
        "usage_date",
        "sku_name",
        "usage_type",
        "job_id",
        "warehouse_id",
        "endpoint_name",
    ).agg(*aliased_columns(compute_units="CAST(sum(usage_quantity) AS DECIMAL(28, 6))"))


def price_usage(daily_usage: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Add the estimated cost at list prices: 0 for an unpriced SKU, or null without a price list.

    ``prices`` has ``sku_name``, ``valid_from`` (null for no start date) and ``list_price``. A price
    is effective until the SKU's next one, so each row is priced exactly once. An effective price
    with more than four decimal places fails the job instead of being rounded.
    """
    if prices is None:
        return daily_usage.select(
            "*", *aliased_columns(estimated_cost_usd="CAST(NULL AS DECIMAL(28, 8))")
        )
    price_history = prices.groupBy("sku_name").agg(
        *aliased_columns(prices="collect_set(struct(valid_from, list_price))")
    )
    effective_entry = "array_max(filter(prices, p -> p.valid_from IS NULL OR p.valid_from <= usage_date))"
    # With a wider price type the product would exceed 38 digits, and Spark would round it to 6 places.
    list_price = f"coalesce({effective_entry}.list_price, 0)"
    scale_error_expr = "raise_error(concat('a list price of ', sku_name, ' has over four decimal places'))"
    price_expr = f"CAST(IF({list_price} = round({list_price}, 4), {list_price}, {scale_error_expr}) AS DECIMAL(9, 4))"
    cost_expr = f"CAST(compute_units * {price_expr} AS DECIMAL(28, 8))"
    usage_with_prices = lookup_join(daily_usage, price_history, ["sku_name"], "left")
    return usage_with_prices.select(
        *daily_usage.columns, *aliased_columns(estimated_cost_usd=cost_expr)
    )


def job_reliability(
    runs: DataFrame, window: DateWindow, billing_jobs: Sequence[str] = BILLING_JOBS
) -> DataFrame:
    """Compute success rate, durations and latest state per job for runs started in the window."""
    success_count_expr = "count_if(result_state = 'SUCCESS')"
    agg_exprs = aliased_columns(
        job_name=f"max_by(job_name, {_RUN_ORDER_KEY})",
        run_count="count(*)",
        success_count=success_count_expr,
        failure_count="count_if(result_state IN ('FAILED', 'TIMED_OUT'))",
        success_rate_pct=f"CAST({rounded_percent(success_count_expr, 'count(*)', 1)} AS DECIMAL(4, 1))",
        avg_duration_minutes="avg(run_duration_minutes)",
        p95_duration_minutes=percentile_expr("run_duration_minutes", 0.95),
        last_run_ts="max(end_time)",
        last_run_state=f"max_by(result_state, {_RUN_ORDER_KEY})",
    )
    runs_in_window = runs.filter(window.has_instant("start_time")).select(
        *("job_id", "job_name", "run_id", "start_time", "end_time"),
        *("result_state", "run_duration_minutes"),
    )
    runs_by_job = with_positions(
        runs_in_window, ["job_id"], "run_duration_minutes"
    ).groupBy("job_id")
    is_billing_job = F.col("job_name").isin(list(billing_jobs))
    return runs_by_job.agg(*agg_exprs).withColumn("is_billing_job", is_billing_job)


def compute_hourly_utilization(
    statements: DataFrame, bi_client: str = "bi_chat", agent_substring: str = "serving"
) -> DataFrame:
    """Compute load, failures, exact latency percentiles and queue time per warehouse and UTC hour.

    BI queries are those whose client name equals ``bi_client``. Agent queries are those whose
    client name contains ``agent_substring``.
    """
    client_col = F.col("client_application")
    group_keys = ["warehouse_id", "hour_bucket"]
    query_metrics = statements.select(
        *("warehouse_id", "total_duration_ms", "waiting_at_capacity_ms"),
        *aliased_columns(
            hour_bucket=utc_hour("start_time"), failed="execution_status != 'FINISHED'"
        ),
        (client_col == bi_client).alias("from_bi"),
        client_col.contains(agent_substring).alias("from_agent"),
    )
    agg_exprs = aliased_columns(
        query_count="count(*)",
        failed_query_count="count_if(failed)",
        **_LATENCY_PERCENTILE_EXPRS,
        total_duration_ms_sum="coalesce(sum(total_duration_ms), 0)",
        total_queuing_ms="coalesce(sum(waiting_at_capacity_ms), 0)",
        bi_query_count="count_if(from_bi)",
        agent_query_count="count_if(from_agent)",
    )
    return (
        with_positions(query_metrics, group_keys, "total_duration_ms")
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def compute_warehouse_latency(statements: DataFrame) -> DataFrame:
    """Compute exact latency percentiles, up to p99.9, over all statements of each warehouse.

    These cannot be derived from hourly percentiles, whose average underweights busy hours.
    """
    durations = statements.select("warehouse_id", "total_duration_ms")
    agg_exprs = aliased_columns(
        timed_count="count(total_duration_ms)",
        **_LATENCY_PERCENTILE_EXPRS,
        p999_duration_ms=percentile_expr("total_duration_ms", 0.999),
        max_duration_ms="max(total_duration_ms)",
    )
    ranked_durations = with_positions(durations, ["warehouse_id"], "total_duration_ms")
    return ranked_durations.groupBy("warehouse_id").agg(*agg_exprs)


def flag_cost_spikes(
    daily_cost: DataFrame,
    window: DateWindow,
    lookback_days: int = 7,
    threshold_pct: float = 50,
) -> DataFrame:
    """Compute usage and cost for every date in the window and flag usage spikes.

    The baseline is the average over the preceding ``lookback_days``, excluding days without usage.
    """
    date_spine = daily_cost.sparkSession.sql(
        "SELECT explode(sequence(?, ?)) AS kpi_date", args=[window.start, window.end]
    )
    usage_in_window = daily_cost.filter(window.has_date("usage_date")).selectExpr(
        "usage_date AS kpi_date", "compute_units", "estimated_cost_usd"
    )
    daily_totals = (
        usage_in_window.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("kpi_date")
        .agg(*aliased_columns(**_USAGE_AGG_EXPRS))
    )
    # There is one row per date here, so the unpartitioned window is tiny.
    trailing_window = f"OVER (ORDER BY kpi_date ROWS BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"
    change_pct_expr = rounded_percent(
        "compute_units * prior_days - prior_units", "prior_units", 1
    )
    return daily_totals.select(
        "*",
        *aliased_columns(
            prior_units=f"sum(compute_units) {trailing_window}",
            prior_days=f"count(compute_units) {trailing_window}",
        ),
    ).select(
        *daily_totals.columns,
        *aliased_columns(
            units_vs_prior_7d_pct=change_pct_expr,
            cost_anomaly_flag=f"coalesce(units_vs_prior_7d_pct > {threshold_pct:f}, false)",
        ),
    )


def compute_daily_kpis(
    daily_cost: DataFrame,
    runs: DataFrame,
    reliability: DataFrame,
    hourly_utilization: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Compute one row of cost and health KPIs per date. Empty inputs yield nulls and false flags."""
    success_rate = reliability.filter("is_billing_job").selectExpr(
        ratio("sum(success_rate_pct)", "count(*)")
    )
    detection_stats = (
        runs.filter(
            f"contains(job_name, 'anomaly') AND {window.has_instant('start_time')}"
        )
        .groupBy(*aliased_columns(kpi_date=utc_date("start_time")))
        .agg(
            *aliased_columns(
                detection_runs="count(*)",
                state=f"max_by(result_state, {_RUN_ORDER_KEY})",
            )
        )
    )
    total_duration_expr = "greatest(sum(total_duration_ms_sum), 1)"
    warehouse_stats = (
        hourly_utilization.filter(window.has_instant("hour_bucket"))
        .groupBy(*aliased_columns(kpi_date=utc_date("hour_bucket")))
        .agg(
            *aliased_columns(
                bi_query_count="sum(bi_query_count)",
                queuing_pct=rounded_percent(
                    "sum(total_queuing_ms)", total_duration_expr, 2
                ),
                avg_bi_latency_ms="avg(p50_duration_ms) FILTER (WHERE bi_query_count > 0)",
            )
        )
    )
    cost_kpis = flag_cost_spikes(daily_cost, window)
    return (
        cost_kpis.join(detection_stats, "kpi_date", "left")
        .join(warehouse_stats, "kpi_date", "left")
        .select(
            *cost_kpis.columns,
            success_rate.scalar().alias("billing_job_success_rate"),
            *aliased_columns(
                anomaly_detection_ran="detection_runs IS NOT NULL",
                anomaly_detection_state="state",
            ),
            "bi_query_count",
            "queuing_pct",
            "avg_bi_latency_ms",
        )
    )


def summarize_window_usage(kpis: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row with the window's total compute units, cost and number of days with usage."""
    return kpis.filter(window.has_date("kpi_date")).agg(
        *aliased_columns(days_with_usage="count(compute_units)", **_USAGE_AGG_EXPRS)
    )


def compare_week_over_week(kpis: DataFrame, end_date: date) -> DataFrame:
    """Compare usage, cost and BI latency for the week ending on ``end_date`` with the prior week."""
    is_current_week = DateWindow.ending(end_date, 6).has_date("kpi_date")
    return (
        kpis.filter(DateWindow.ending(end_date, 13).has_date("kpi_date"))
        .groupBy(
            *aliased_columns(
                week_name=f"IF({is_current_week}, 'this_week', 'last_week')"
            )
        )
        .agg(
            *aliased_columns(
                **_USAGE_AGG_EXPRS,
                bi_query_count="sum(bi_query_count)",
                avg_bi_latency_ms="avg(avg_bi_latency_ms)",
            )
        )
    )


def get_failing_billing_jobs(reliability: DataFrame) -> DataFrame:
    """Return the billing jobs with at least one failed or timed-out run."""
    return reliability.filter("is_billing_job AND failure_count > 0").select(
        "job_id",
        "job_name",
        "run_count",
        "failure_count",
        "success_rate_pct",
        "last_run_state",
        "last_run_ts",
    )
