"""Register and validate the SQL views and lookup functions of the serving layer."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from billwright.errors import DataQualityError
from billwright.functions.columns import aliased_columns
from billwright.operators import lookups
from billwright.operators.alerts import MONITORING_SUMMARY_SQL
from billwright.operators.lookups import MONITORING_STATUS, STANDARD_LOOKUPS, Lookup
from billwright.operators.rating import ANALYTICS_COLUMNS
from billwright.operators.tariff import PII_COLUMNS
from billwright.plans.domains import FULL_SCAN_EXPR, ViewCheck
from billwright.plans.faq_index import FaqIndex
from billwright.session import run_concurrently
from billwright.sources.change_log import latest_rows_sql
from billwright.sources.schemas import create_literal_df
from billwright.sources.tables import Warehouse
from billwright.streaming.totals import MOST_EVENTS_FIRST, TOTAL_KEY

log = logging.getLogger(__name__)

# SQL template and source tables for each serving view, keyed by view name.
VIEWS = {
    "invoice_analytics": (
        f"SELECT {', '.join(ANALYTICS_COLUMNS)} FROM {{monthly_invoices}}",
        ["monthly_invoices"],
    ),
    "anomaly_list": ("SELECT * FROM {anomalies}", ["anomalies"]),
    "dispute_list": (
        f"SELECT {', '.join(lookups.DISPUTE_HISTORY.columns)} FROM {{disputes}}",
        ["disputes"],
    ),
    "monitoring_summary": (MONITORING_SUMMARY_SQL, ["anomalies", "alerts"]),
    "running_charges": (
        latest_rows_sql("{running_charges}", TOTAL_KEY, MOST_EVENTS_FIRST),
        ["running_charges"],
    ),
}

# Lookups required in every deployment, each with the profile column used as its lookup key.
_BASIC_LOOKUPS = {
    "customer": (lookups.CUSTOMER, "customer_id"),
    "invoices": (lookups.INVOICES, "customer_id"),
    "usage": (lookups.RECENT_USAGE, "product_identifier"),
    "plans": (lookups.PLANS, None),
}
_REPORT_SCHEMA = """
    lookup_name STRING, request_count BIGINT, answered_count BIGINT, row_count BIGINT,
    max_rows BIGINT, forbidden_columns STRING, passed BOOLEAN, error STRING
"""


def register_sql(warehouse: Warehouse, as_of: datetime | None = None) -> list[str]:
    """Register the lookups and views whose source tables exist, and return their names.

    None of them exposes PII. They re-read their tables on every query, so results reflect later
    writes. The same applies to the scalar function ``faq_answer``, which is also registered if the
    FAQ is indexed with the default embedder.
    """
    spark, registered_names = warehouse.spark, []
    for lookup in STANDARD_LOOKUPS:
        if (table := warehouse.table(lookup.table)).exists():
            lookup.follow(spark, table.relation, as_of)
            registered_names.append(lookup.name)
    for view_name, (sql_template, table_names) in VIEWS.items():
        if all(warehouse.table(name).exists() for name in table_names):
            relations = {name: warehouse.table(name).relation for name in table_names}
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {sql_template.format(**relations)}"
            )
            registered_names.append(view_name)
    if MONITORING_STATUS.table in registered_names:
        MONITORING_STATUS.follow(spark, MONITORING_STATUS.table, as_of)
        registered_names.append(MONITORING_STATUS.name)
    if (index := FaqIndex(warehouse)).is_ready():
        index.register_sql()
    return registered_names


def build_privacy_checks(registered_names: Sequence[str]) -> list[ViewCheck]:
    """Build checks that the registered lookups and views contain no PII columns."""
    lookup_views = {lookup.name: lookup.view for lookup in STANDARD_LOOKUPS}
    return [
        ViewCheck(lookup_views.get(name, name), (), PII_COLUMNS)
        for name in registered_names
    ]


def check_lookups(spark: SparkSession) -> DataFrame:
    """Validate the four basic lookups for every customer in ``canonical_customer_profile``.

    Returns one row per lookup. A lookup passes if all its results are readable, contain no PII
    columns and stay within its row limit. An unregistered or failing lookup is reported in the
    ``error`` column and does not stop the other checks.
    """
    profile = spark.table("canonical_customer_profile")
    if profile.isEmpty():
        log.warning(
            "The customer profile is empty, so no lookup is asked about any customer"
        )

    def validate_lookup(name: str, lookup: Lookup, id_column: str | None) -> tuple:
        try:
            columns, request_count, (answered_count, row_count, max_rows) = (
                _run_lookup_for_all_customers(lookup, profile, id_column)
            )
        except (PySparkException, Py4JJavaError, DataQualityError) as error:
            reason = str(error).partition("\n")[0]
            log.warning("The lookup %s failed: %s", name, reason)
            return name, 0, 0, 0, 0, "", False, reason
        forbidden = ",".join(
            sorted({column.lower() for column in columns} & set(PII_COLUMNS))
        )
        passed = not forbidden and max_rows <= (lookup.limit or max_rows)
        return (
            name,
            request_count,
            answered_count,
            row_count,
            max_rows,
            forbidden,
            passed,
            None,
        )

    checks = (
        partial(validate_lookup, name, *lookup_args)
        for name, lookup_args in _BASIC_LOOKUPS.items()
    )
    return create_literal_df(spark, run_concurrently(spark, *checks), _REPORT_SCHEMA)


def _run_lookup_for_all_customers(
    lookup: Lookup, profile: DataFrame, id_column: str | None
) -> tuple[list[str], int, tuple[int, int, int]]:
    """Run a lookup and return ``(columns, request_count, (answered_count, row_count, max_rows))``.

    Calls the registered SQL function for all requests in a single lateral join. Spark plans a call
    with a literal argument differently, so the request with the most rows is also run that way.
    """
    spark = profile.sparkSession
    if id_column is None:
        single_result = spark.sql(f"SELECT * FROM {lookup.name}()")
        single_count = _count_rows_full_scan(single_result)
        return (
            single_result.columns,
            1,
            (min(single_count, 1), single_count, single_count),
        )

    requests = profile.selectExpr(f"STRING({id_column}) AS request").dropna().distinct()
    results = spark.sql(
        f"SELECT request, answer.* FROM {{requests}}, LATERAL {lookup.name}(request) AS answer",
        requests=requests,
    )
    counts_by_request = results.groupBy("request").agg(
        *aliased_columns(length="count(*)", read=FULL_SCAN_EXPR)
    )
    request_count, answered_count, row_count, max_rows, max_rows_key, _ = (
        requests.join(counts_by_request, "request", "left")
        .selectExpr(
            *(
                "count(*)",
                "count(length)",
                "coalesce(sum(length), 0)",
                "coalesce(max(length), 0)",
            ),
            *("max(struct(length, request)).request", "max(read)"),
        )
        .first()
    )
    single_result = spark.sql(f"SELECT * FROM {lookup.name}(?)", args=[max_rows_key])
    if (single_count := _count_rows_full_scan(single_result)) != max_rows:
        raise DataQualityError(
            f"{max_rows_key} gets {single_count} rows alone, but {max_rows} among all requests"
        )
    return single_result.columns, request_count, (answered_count, row_count, max_rows)


def _count_rows_full_scan(df: DataFrame) -> int:
    """Count the rows, forcing a full scan of every column."""
    return df.selectExpr("count(*)", FULL_SCAN_EXPR).first()[0]
