"""Lookup queries used by support staff and dashboards.

Each is declared once and can then be called on a DataFrame, registered as a SQL table function or,
if it takes an id, run for a whole table of requests in one batch job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns, order_clause, order_columns
from billwright.functions.dates import timestamp_literal, month_key, utc_date
from billwright.functions.text import parse_id
from billwright.operators.disputes import IS_OPEN
from billwright.operators.joins import lookup_join
from billwright.operators.metering import EVENT_COLUMNS
from billwright.operators.rating import INVOICE_COLUMNS
from billwright.operators.relational import get_top_k_per_key, get_top_k
from billwright.operators.tariff import PII_COLUMNS
from billwright.sources.buckets import bucket_pruning_predicate


@dataclass(frozen=True, kw_only=True)
class Lookup:
    """A parameterised query against the stored table ``table``.

    ``condition`` may reference the ``columns``, the ``parameters`` and ``run_time``, which is
    ``as_of`` if given and the time of the call otherwise.
    """

    name: str
    table: str
    parameters: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)
    condition: str = "true"
    columns: Sequence[str] | None = None
    order: Sequence[str] = ()
    limit: int | None = None

    @property
    def view(self) -> str:
        """The name of the view that backs the SQL function."""
        return f"{self.name}_source"

    def __call__(
        self, rows: DataFrame, *arguments, as_of: datetime | None = None
    ) -> DataFrame:
        """Run the lookup. The arguments are constant-folded into the scan filter."""
        bound_params = self._bind(self._signature(), arguments)
        result = (
            self._source(rows, as_of)
            .withColumns(bound_params)
            .filter(self._filter(rows))
        )
        if self.order:
            result = result.orderBy(*order_columns(self.order))
        if self.limit:
            result = result.limit(self.limit)
        return result.selectExpr(*self._columns(rows))

    def register(self, rows: DataFrame, as_of: datetime | None = None) -> None:
        """Register the lookup over ``rows`` in their session, for ``SELECT * FROM <name>(...)``."""
        self._source(rows, as_of).createOrReplaceTempView(self.view)
        self._define_function(rows)

    def follow(
        self, spark: SparkSession, relation: str, as_of: datetime | None = None
    ) -> None:
        """Like :meth:`register`, but each call reads the current data in the SQL ``relation``."""
        rows = spark.sql(f"SELECT * FROM {relation}")
        select_list = ", ".join(self._offered(rows, as_of))
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {self.view} AS SELECT {select_list} FROM {relation}"
        )
        self._define_function(rows)

    def _define_function(self, rows: DataFrame) -> None:
        defaults = {name: f"DEFAULT {value:d}" for name, value in self.defaults.items()}
        signature = ", ".join(
            f"{name} {dtype} {defaults.get(name, '')}"
            for name, dtype in self._signature().items()
        )
        rows.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({signature}) RETURNS TABLE
            RETURN {self._statement(rows)}
        """)

    def _statement(self, rows: DataFrame) -> str:
        columns = ", ".join(self._columns(rows))
        order_by = order_clause(self.order) if self.order else ""
        source = f"{self.view} WHERE {self._filter(rows)}"
        if self.limit:
            # With a LIMIT, Spark would lose rows when the function is called in a LATERAL join.
            ranked = f"SELECT {columns}, row_number() OVER ({order_by}) AS row_rank FROM {source}"
            source = f"({ranked}) WHERE row_rank <= {self.limit:d}"
        return f"SELECT {columns} FROM {source} {order_by}"

    def _signature(self) -> Mapping[str, str]:
        return self.parameters

    def _filter(self, rows: DataFrame) -> str:
        return self.condition

    def _columns(self, rows: DataFrame) -> Sequence[str]:
        return self.columns or rows.columns

    def _source(self, rows: DataFrame, as_of: datetime | None) -> DataFrame:
        return rows.selectExpr(*self._offered(rows, as_of))

    def _offered(self, rows: DataFrame, as_of: datetime | None) -> list[str]:
        """Return only the lookup's columns and ``run_time``, so its view exposes no others."""
        return [
            *self._columns(rows),
            f"{timestamp_literal(as_of) if as_of else 'now()'} AS run_time",
        ]

    def _bind(
        self, parameters: Mapping[str, str], arguments: Sequence
    ) -> dict[str, Column]:
        values = {**self.defaults, **dict(zip(parameters, arguments, strict=False))}
        if len(arguments) > len(parameters) or values.keys() != parameters.keys():
            raise TypeError(
                f"{self.name} takes the arguments ({', '.join(parameters)})"
            )
        return {
            name: F.lit(values[name]).cast(dtype) for name, dtype in parameters.items()
        }


@dataclass(frozen=True, kw_only=True)
class IdLookup(Lookup):
    """A lookup whose first argument is an id string. A malformed id returns no rows.

    With ``empty_means_all``, the empty string requests one result set across all ids. ``hot_keys``
    means that the row count per id is unbounded. If the table is bucketed by ``key``, a call reads
    only the bucket that contains the id.
    """

    key: str = "customer_id"
    empty_means_all: bool = False
    hot_keys: bool = False

    def answer_all(self, rows: DataFrame, requests: DataFrame, *arguments) -> DataFrame:
        """Run the lookup for every distinct ``input_id`` in ``requests`` with a single join.

        If there is a limit, each result set is ranked in ``row_rank``. With ``empty_means_all``,
        ``request_key`` identifies the result set: it is either the id or ``ALL``.
        """
        bound_params = self._bind(self.parameters, arguments)
        eligible = (
            rows.withColumns(bound_params)
            .filter(self.condition)
            .selectExpr(*self._columns(rows))
        )
        results = self.only_requested(eligible, requests)
        if self.limit:
            results = self.numbered(results)
        if not self.empty_means_all:
            return results
        global_top_k = get_top_k(eligible, self.order, self.limit).filter(
            requests.filter("input_id = ''").exists()
        )
        return global_top_k.selectExpr("'ALL' AS request_key", "*").unionByName(
            results.selectExpr(f"CAST({self.key} AS STRING) AS request_key", "*")
        )

    def only_requested(self, rows: DataFrame, requests: DataFrame) -> DataFrame:
        """Return the rows whose key matches a well-formed ``input_id`` in ``requests``."""
        ids = (
            requests.select(*aliased_columns(**{self.key: parse_id("input_id")}))
            .dropna()
            .distinct()
        )
        join_fn = lookup_join if self.hot_keys else DataFrame.join
        return join_fn(rows, ids, [self.key], "left_semi").selectExpr(*rows.columns)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Rank each id's rows in ``row_rank`` by the lookup's order and apply its limit."""
        return get_top_k_per_key(rows, [self.key], self.order, self.limit)

    def _statement(self, rows: DataFrame) -> str:
        if self.empty_means_all or not self.limit:
            return super()._statement(rows)
        # Filter by id after ranking, so a LATERAL call limits a hot key's rows before the shuffle.
        columns = ", ".join(self._columns(rows))
        order_by = order_clause(self.order)
        return f"""
            SELECT {columns}
            FROM (
                SELECT {columns}, row_number() OVER (PARTITION BY {self.key} {order_by}) AS row_rank
                FROM {self._ranked_source()} WHERE {self._eligible(rows)}
            )
            WHERE row_rank <= {self.limit:d} AND {self.key} = {parse_id("input_id")} {order_by}
        """

    def _ranked_source(self) -> str:
        """Return the view, rebalanced to the advisory partition size if ``hot_keys`` is set.

        The pre-shuffle group limit sorts a task's entire input, and a Parquet split expands tenfold
        in memory. Spark can split a hot key only if the rows are not partitioned by the key itself.
        """
        if not self.hot_keys:
            return self.view
        return f"(SELECT /*+ REBALANCE(_hash) */ *, xxhash64({self.key}) AS _hash FROM {self.view})"

    def _signature(self) -> Mapping[str, str]:
        return {"input_id": "STRING", **self.parameters}

    def _filter(self, rows: DataFrame) -> str:
        id_predicate = f"{self.key} = {parse_id('input_id')}"
        if self.empty_means_all:
            id_predicate += " OR input_id = ''"
        return f"({id_predicate}) AND {self._eligible(rows)}"

    def _eligible(self, rows: DataFrame) -> str:
        # This predicate holds for every row, but it enables bucket pruning for a constant id.
        bucket_predicate = (
            bucket_pruning_predicate(self.key) if "bucket" in rows.columns else "true"
        )
        return f"{bucket_predicate} AND ({self.condition})"

    def _offered(self, rows: DataFrame, as_of: datetime | None) -> list[str]:
        return [*super()._offered(rows, as_of), *{"bucket"}.intersection(rows.columns)]


def _hours_ago_expr(hours: str) -> str:
    return f"timestamp_micros(unix_micros(run_time) - {hours} * 3600000000L)"


_TODAY = utc_date("run_time")
_DISPUTE_COLUMNS = (
    "dispute_id",
    "customer_id",
    "dispute_type",
    "status",
    "description",
    "disputed_amount_usd",
    "created_at",
    "anomaly_id",
)

PLANS = Lookup(name="lookup_plans", table="plans", order=["plan_key"])
CUSTOMER = IdLookup(
    name="lookup_customer",
    table="customers",
    columns=["customer_id", "device_id", "plan", "contract_start_dt"],
)
CUSTOMER_CONTACT = replace(
    CUSTOMER, name="lookup_customer_contact", columns=[*CUSTOMER.columns, *PII_COLUMNS]
)
RECENT_USAGE = IdLookup(
    name="lookup_recent_usage",
    table="billable_usage",
    key="device_id",
    hot_keys=True,
    columns=[*EVENT_COLUMNS, "contract_start_dt"],
    order=["-event_ts", "event_type", "minutes", "bytes_transferred"],
    limit=100,
)
INVOICES = IdLookup(
    name="lookup_invoices",
    table="monthly_invoices",
    columns=INVOICE_COLUMNS,
    order=["-event_month"],
)
ANOMALIES = IdLookup(
    name="lookup_anomalies",
    table="anomalies",
    empty_means_all=True,
    columns=[
        "anomaly_id",
        "customer_id",
        "event_month",
        "plan_name",
        "total_charges",
        "anomaly_type",
        "anomaly_detail",
        "detected_at",
    ],
    order=["-total_charges", "anomaly_id"],
    limit=50,
)
MONITORING_STATUS = Lookup(
    name="lookup_monitoring_status",
    table="monitoring_summary",
    parameters={"since_hours": "INT"},
    condition=f"since_hours = 0 OR last_detection_ts >= {_hours_ago_expr('since_hours')}",
    order=["-event_month", "anomaly_type"],
)
OPERATIONAL_KPIS = Lookup(
    name="lookup_operational_kpis",
    table="operational_kpis",
    parameters={"days_back": "INT"},
    condition=f"kpi_date >= date_sub({_TODAY}, days_back)",
    order=["-kpi_date"],
)
JOB_RELIABILITY = Lookup(
    name="lookup_job_reliability",
    table="job_reliability",
    parameters={"billing_only": "BOOLEAN"},
    condition="is_billing_job OR NOT billing_only",
    order=["-is_billing_job", "success_rate_pct", "job_id"],
)
ACCOUNT = IdLookup(
    name="lookup_account",
    table="account_dimension",
    columns=[
        "customer_id",
        "erp_account_id",
        "account_type",
        "credit_rating",
        "payment_terms_days",
        "account_status",
        "ar_balance_usd",
        "overdue_balance_usd",
        "erp_segment",
        "erp_source_system",
    ],
)
ATTRIBUTION = IdLookup(
    name="lookup_attribution",
    table="revenue_attribution",
    parameters={"input_month": "STRING"},
    condition="input_month = '' OR event_month = input_month",
    columns=[
        "customer_id",
        "event_month",
        "billed_total_usd",
        "erp_recognized_revenue_usd",
        "erp_collected_revenue_usd",
        "erp_overdue_revenue_usd",
        "revenue_variance_usd",
        "revenue_variance_pct",
    ],
    order=["-event_month"],
)
FINANCE_SUMMARY = Lookup(
    name="lookup_finance_summary",
    table="finance_summary",
    parameters={"months_back": "INT"},
    condition=f"event_month >= {month_key(f'add_months({_TODAY}, -months_back)')}",
    order=["-event_month", "-total_billed_usd", "account_type", "erp_segment"],
)
FX_HISTORY = Lookup(
    name="lookup_fx_history",
    table="fx_daily",
    parameters={"currency": "STRING", "days_back": "INT"},
    defaults={"days_back": 90},
    condition=f"""
        currency IN (from_currency, to_currency)
        AND rate_date BETWEEN date_sub({_TODAY}, days_back) AND {_TODAY}
    """,
    order=["-rate_date", "from_currency", "to_currency"],
)
OPEN_DISPUTES = IdLookup(
    name="lookup_open_disputes",
    table="disputes",
    hot_keys=True,
    empty_means_all=True,
    condition=IS_OPEN,
    columns=_DISPUTE_COLUMNS,
    order=["-created_at", *(name for name in _DISPUTE_COLUMNS if name != "created_at")],
    limit=50,
)
DISPUTE_HISTORY = IdLookup(
    name="lookup_dispute_history",
    table="disputes",
    hot_keys=True,
    columns=[*_DISPUTE_COLUMNS, "updated_at", "resolved_at", "resolved_amount_usd"],
    order=["-created_at", "dispute_id"],
)
WRITE_AUDIT = Lookup(
    name="lookup_write_audit",
    table="write_audit",
    parameters={"hours_back": "INT"},
    condition=f"executed_at >= {_hours_ago_expr('hours_back')}",
    columns=[
        "audit_id",
        "operation_id",
        "action_type",
        "target_record_id",
        "customer_id",
        "result_status",
        "error_detail",
        "executed_at",
    ],
    # Descending audit_id puts an operation's outcome record before its intent record.
    order=["-executed_at", "-operation_id", "-audit_id"],
    limit=100,
)

# Lookups registered by default. CUSTOMER_CONTACT exposes PII and must be registered explicitly.
STANDARD_LOOKUPS = (
    PLANS,
    CUSTOMER,
    RECENT_USAGE,
    INVOICES,
    ANOMALIES,
    MONITORING_STATUS,
    OPERATIONAL_KPIS,
    JOB_RELIABILITY,
    ACCOUNT,
    ATTRIBUTION,
    FINANCE_SUMMARY,
    FX_HISTORY,
    OPEN_DISPUTES,
    DISPUTE_HISTORY,
    WRITE_AUDIT,
)
