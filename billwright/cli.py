"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from billwright.config import SIGNING_KEY_VARIABLE
from billwright.config.mappings import load_industry
from billwright.config.personas import load_personas
from billwright.config.prices import load_list_prices
from billwright.errors import BillwrightError, ConfigurationError, DataQualityError
from billwright.functions.dates import to_utc
from billwright.operators import commands
from billwright.operators.search.cells import CellSettings
from billwright.plans import (
    daily,
    domains,
    faq,
    finance,
    governance,
    invoicing,
    monitoring,
    serving,
    telemetry,
    writeback,
)
from billwright.plans.faq_index import FaqIndex
from billwright.queries.catalog import get_all_queries
from billwright.session import build_session
from billwright.sources import erp
from billwright.sources.database import Database
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import create_literal_df
from billwright.sources.scratch import scratch_scope
from billwright.sources.tables import Warehouse
from billwright.streaming import expectations, month_close, running_charges
from billwright.streaming.dimensions import (
    DimensionLoader,
    make_customers_loader,
    stored_terms,
)
from billwright.streaming.progress import recorded_progress
from billwright.streaming.runner import StreamConfig, wait_for

log = logging.getLogger(__name__)

ERP_PASSWORD_VARIABLE = "BILLWRIGHT_ERP_PASSWORD"


def _parse_timestamp(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{error}; write it like 2025-06-30T18:00Z"
        ) from error


_OPTIONS = {
    "--input": {"required": True, "help": "folder of the raw Parquet tables"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--as-of": {
        "type": _parse_timestamp,
        "help": "run time with its zone, in ISO 8601 (default: now)",
    },
    "--received-before": {
        "type": _parse_timestamp,
        "help": "bill only usage that arrived before this",
    },
    "--tariff-file": {
        "help": "JSON Lines tariff to use instead of the table billing_plans"
    },
    "--prices": {"help": "TOML price list to use instead of the table list_prices"},
    "--stop-after": {"choices": daily.TASKS, "help": "last task to run"},
    "--start": {
        "type": date.fromisoformat,
        "help": "first date (default: 30 days before the end)",
    },
    "--end": {"type": date.fromisoformat, "help": "last date (default: the run date)"},
    "--tenant": {"help": "ingest only this tenant"},
    "--erp-url": {
        "help": f"JDBC URL of the ERP; the password is in ${ERP_PASSWORD_VARIABLE}"
    },
    "--erp-user": {"help": "user name at the ERP database"},
    "--personas": {"help": "TOML persona rules (default: the packaged ones)"},
    "--industry": {
        "default": "telecom",
        "help": "telecom, saas, utility or a TOML mapping",
    },
    "--every": {
        "help": "run forever, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "most input files to take in one batch"},
    "--stored-terms": {
        "action": "store_true",
        "help": "take customers and plans from the warehouse, not from the input",
    },
    "--recall": {
        "type": float,
        "default": CellSettings.recall,
        "help": "share of hits to find",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    "name": {"help": "name of a ready-made query"},
    "question": {"help": "a question in free text"},
    "statement": {"help": "SQL over the lookups and views"},
}


@dataclass(frozen=True)
class _RunContext:
    spark: SparkSession
    options: argparse.Namespace
    started: datetime

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.input)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def as_of(self) -> datetime:
        return self.options.as_of or self.started

    @property
    def prices(self) -> DataFrame | None:
        return (
            load_list_prices(self.spark, self.options.prices)
            if self.options.prices
            else None
        )

    @property
    def pace(self) -> StreamConfig:
        return StreamConfig(self.options.every, self.options.files_per_batch)

    @property
    def terms(self) -> DimensionLoader | None:
        return stored_terms(self.warehouse) if self.options.stored_terms else None


def _run_daily(run: _RunContext) -> None:
    """Run invoices, anomalies, alerts, telemetry, finance and dispute ageing; safe to restart."""
    daily.run_daily(
        run.inputs,
        run.warehouse,
        run.as_of,
        prices=run.prices,
        stop_after=run.options.stop_after,
    )


def _run_invoices(run: _RunContext) -> None:
    """Rate all usage and generate invoices."""
    invoicing.run_invoicing(
        run.inputs,
        run.warehouse,
        received_before=run.options.received_before,
        tariff_file=run.options.tariff_file,
    )


def _rebill(run: _RunContext) -> None:
    """Add newly arrived usage to the stored invoices."""
    cutoff = run.options.received_before
    changes = invoicing.rebill(run.inputs, run.warehouse, received_before=cutoff)
    changes.groupBy("change_kind").count().show()


def _restate(run: _RunContext) -> None:
    """Restate the stored invoices after usage files, customers or plans have changed."""
    adjustments = invoicing.restate_invoices(run.inputs, run.warehouse)
    adjustments.groupBy("adjustment_kind").agg(
        {"*": "count", "adjustment": "sum"}
    ).show()


def _reconcile_usage(run: _RunContext) -> None:
    """Reconcile all usage as billed or dropped, and store the dropped events with the reason."""
    totals = invoicing.reconcile_usage(run.inputs, run.warehouse)
    totals.groupBy("disposition").sum("event_count").show()


def _monitor(run: _RunContext) -> None:
    """Score the stored invoices for anomalies and dispatch alerts."""
    monitoring.score_invoices(run.warehouse, run.as_of)
    monitoring.dispatch_alerts(run.warehouse, run.as_of)


def _run_telemetry(run: _RunContext) -> None:
    """Ingest the platform logs and aggregate daily cost and health metrics."""
    filters = {name: getattr(run.options, name) for name in ("start", "end", "tenant")}
    telemetry.run_telemetry(
        run.inputs, run.warehouse, run.as_of, prices=run.prices, **filters
    )


def _run_finance(run: _RunContext) -> None:
    """Reconcile the stored invoices with the ERP."""
    if run.options.erp_url:
        password = os.environ.get(ERP_PASSWORD_VARIABLE)
        database = Database(run.options.erp_url, run.options.erp_user, password)
        feeds = erp.database_feeds(run.spark, database)
    else:
        feeds = erp.file_feeds(run.inputs)
    invoices = run.warehouse.read("monthly_invoices")
    customers = run.warehouse.read("customers")
    finance.run_finance(feeds, invoices, customers, run.warehouse, run.as_of)


def _apply_commands(run: _RunContext) -> None:
    """Apply the confirmed writes in the assistant's call log, with an audit trail."""
    resolved = commands.resolve_commands(
        run.inputs.read("assistant_calls"), _get_signing_key()
    )
    processed_count = writeback.apply_audited_commands(
        run.warehouse, commands.get_confirmed_commands(resolved)
    )
    log.info("Processed %d commands", processed_count)


def _age_disputes(run: _RunContext) -> None:
    """Escalate disputes that have been pending for more than five days."""
    writeback.import_disputes(run.warehouse, run.inputs.read("disputes"))
    writeback.escalate_overdue_disputes(run.warehouse, run.as_of)


def _run_disputes(run: _RunContext) -> None:
    """Import disputes, apply confirmed commands, and escalate overdue disputes."""
    resolved = commands.resolve_commands(
        run.inputs.read("assistant_calls"), _get_signing_key()
    )
    writeback.import_disputes(run.warehouse, run.inputs.read("disputes"))
    writeback.run_dispute_job(
        run.warehouse, run.as_of, commands.get_confirmed_commands(resolved)
    )


def _tag_tables(run: _RunContext) -> None:
    """Apply the standard governance tags to all tables and export the tags."""
    governance.run_tagging(run.warehouse, run.inputs.read("asset_tags"), run.as_of)


def _audit_calls(run: _RunContext) -> None:
    """Audit the assistant's calls against table policies and persona rules."""
    personas = load_personas(run.options.personas)
    governance.run_call_audit(run.inputs, run.warehouse, _get_signing_key(), personas)


def _review_sessions(run: _RunContext) -> None:
    """Match audited writes to assistant sessions and show the sessions with denied writes."""
    run.inputs.require_columns("assistant_calls", "asset_tags")
    calls = run.inputs.read("assistant_calls")
    asset_tags = run.inputs.read("asset_tags")
    audit_log = run.warehouse.read("write_audit")
    personas = load_personas(run.options.personas)
    review = governance.review_sessions(
        calls, asset_tags, audit_log, _get_signing_key(), personas
    )
    run.warehouse.store("session_review", review).filter("denied_writes > 0").show()


def _validate(run: _RunContext) -> None:
    """Publish and validate an industry's canonical views, and run SQL-layer privacy checks."""
    industry = load_industry(run.options.industry)
    sources = domains.find_sources(industry, run.warehouse, run.inputs)
    privacy_checks = serving.build_privacy_checks(serving.register_sql(run.warehouse))
    check_results = domains.publish_and_validate(
        run.spark, industry, sources, privacy_checks
    )
    check_results.show(check_results.count(), truncate=False)
    if not check_results.filter("NOT passed").isEmpty():
        raise DataQualityError(f"not all views of {industry.name} passed their checks")


def _check_lookups(run: _RunContext) -> None:
    """Run the basic lookups for every stored customer and validate the results."""
    serving.register_sql(run.warehouse)
    sources = {"customers": run.warehouse.read("customers")}
    domains.publish_view(
        run.spark, "customer_profile", load_industry("telecom"), sources
    )
    check_results = serving.check_lookups(run.spark)
    check_results.show(truncate=False)
    if not check_results.filter("NOT passed").isEmpty():
        raise DataQualityError("not all lookups passed their checks")


def _onboard(run: _RunContext) -> None:
    """Map an industry's tables onto the canonical views, and store each customer's position."""
    industry = load_industry(run.options.industry)
    sources = domains.find_sources(industry, run.warehouse, run.inputs)
    run.warehouse.store(
        "customer_positions", domains.onboard(run.spark, industry, sources)
    )


def _refresh_faq(run: _RunContext) -> None:
    """Export the FAQ from the documents table and sync its vector index."""
    entries = run.inputs.read("documents").filter("text IS NOT NULL")
    faq.export_faq(
        run.warehouse, entries.selectExpr("doc_id AS faq_id", "text AS entry")
    )
    faq.sync_index(run.warehouse, entries).groupBy("sync_action").count().show()


def _evaluate_faq(run: _RunContext) -> None:
    """Measure each search method's hit rate, using each FAQ entry's own question as the query."""
    entries = run.inputs.read("documents").selectExpr("doc_id", "text", "text AS entry")
    faq.evaluate_retrieval(run.warehouse, entries)
    run.warehouse.read("faq_retrieval_rates").show()


def _tune_faq(run: _RunContext) -> None:
    """Tune the FAQ index to probe the fewest cells that meet target recall on the benchmark."""
    questions = run.inputs.read("benchmark").selectExpr("item_id AS query_id", "text")
    recall_curve = FaqIndex(run.warehouse).tune(questions, run.options.recall)
    run.warehouse.store("faq_recall", recall_curve).filter(
        "used_before OR chosen"
    ).show()


def _ask(run: _RunContext) -> None:
    """Search the stored FAQ index and print the best answer to a question."""
    question = create_literal_df(
        run.spark, [(0, run.options.question)], "query_id BIGINT, text STRING"
    )
    print(faq.ask_index(run.warehouse, question).first().answer)


def _stream_charges(run: _RunContext) -> None:
    """Stream usage into enriched events and running charges."""
    with recorded_progress(run.warehouse):
        running_charges.run_running_charges(
            run.inputs, run.warehouse, run.pace, terms=run.terms
        )


def _stream_month_close(run: _RunContext) -> None:
    """Stream usage into running charges that are finalised two days after month end."""
    with recorded_progress(run.warehouse):
        month_close.run_month_close(
            run.inputs, run.warehouse, run.pace, terms=run.terms
        )


def _stream_checks(run: _RunContext) -> None:
    """Run data quality checks on the usage stream."""
    events = run.inputs.stream("usage_events", run.pace.files_per_batch)
    customers_loader = make_customers_loader(run.inputs)
    with recorded_progress(run.warehouse):
        wait_for(
            expectations.start_usage_checks(
                events, customers_loader, run.warehouse, run.pace
            )
        )


def _run_query(run: _RunContext) -> None:
    """Run a predefined query and show the result."""
    queries = get_all_queries()
    if run.options.name not in queries:
        raise ConfigurationError(
            f"the ready-made queries are: {', '.join(sorted(queries))}"
        )
    queries[run.options.name](run.spark, run.options.input).show(
        run.options.rows, truncate=60
    )


def _run_sql(run: _RunContext) -> None:
    """Run SQL against the warehouse's lookups and views."""
    serving.register_sql(run.warehouse, run.as_of)
    run.spark.sql(run.options.statement).show(run.options.rows, truncate=60)


_FOLDER_OPTIONS = ("--input", "--warehouse")
_STREAMING_OPTIONS = (*_FOLDER_OPTIONS, "--every", "--files-per-batch")
_COMMANDS: dict[str, tuple[Callable[[_RunContext], None], Sequence[str]]] = {
    "daily": (_run_daily, [*_FOLDER_OPTIONS, "--as-of", "--prices", "--stop-after"]),
    "invoices": (
        _run_invoices,
        [*_FOLDER_OPTIONS, "--received-before", "--tariff-file"],
    ),
    "rebill": (_rebill, [*_FOLDER_OPTIONS, "--received-before"]),
    "restate": (_restate, _FOLDER_OPTIONS),
    "reconcile-usage": (_reconcile_usage, _FOLDER_OPTIONS),
    "monitor": (_monitor, ["--warehouse", "--as-of"]),
    "telemetry": (
        _run_telemetry,
        [*_FOLDER_OPTIONS, "--as-of", "--start", "--end", "--tenant", "--prices"],
    ),
    "finance": (_run_finance, [*_FOLDER_OPTIONS, "--as-of", "--erp-url", "--erp-user"]),
    "apply-commands": (_apply_commands, _FOLDER_OPTIONS),
    "age-disputes": (_age_disputes, [*_FOLDER_OPTIONS, "--as-of"]),
    "disputes": (_run_disputes, [*_FOLDER_OPTIONS, "--as-of"]),
    "tag": (_tag_tables, [*_FOLDER_OPTIONS, "--as-of"]),
    "audit-calls": (_audit_calls, [*_FOLDER_OPTIONS, "--personas"]),
    "review-sessions": (_review_sessions, [*_FOLDER_OPTIONS, "--personas"]),
    "validate": (_validate, [*_FOLDER_OPTIONS, "--industry"]),
    "check-lookups": (_check_lookups, ["--warehouse"]),
    "onboard": (_onboard, [*_FOLDER_OPTIONS, "--industry"]),
    "faq": (_refresh_faq, _FOLDER_OPTIONS),
    "evaluate-faq": (_evaluate_faq, _FOLDER_OPTIONS),
    "tune-faq": (_tune_faq, [*_FOLDER_OPTIONS, "--recall"]),
    "ask": (_ask, ["question", "--warehouse"]),
    "stream-charges": (_stream_charges, [*_STREAMING_OPTIONS, "--stored-terms"]),
    "stream-month-close": (
        _stream_month_close,
        [*_STREAMING_OPTIONS, "--stored-terms"],
    ),
    "stream-checks": (_stream_checks, _STREAMING_OPTIONS),
    "query": (_run_query, ["name", "--input", "--rows"]),
    "sql": (_run_sql, ["statement", "--warehouse", "--as-of", "--rows"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="billwright", description="Usage-based billing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billwright").setLevel(logging.INFO)
    spark_conf = {
        "spark.app.name": parser.prog,
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    try:
        with scratch_scope(spark):
            options.job(_RunContext(spark, options, datetime.now(UTC)))
    except (BillwrightError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _get_signing_key() -> bytes:
    key = os.environ.get(SIGNING_KEY_VARIABLE)
    if not key:
        raise ConfigurationError(
            f"put the signing key of the call log in ${SIGNING_KEY_VARIABLE}"
        )
    return key.encode()
