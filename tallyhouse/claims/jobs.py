"""Entry points for the claim jobs, which read their inputs from a data directory.

Jobs that write tables put them under ``output_dir``, which defaults to a new subdirectory of the
session's shared directory. An interrupted job can be rerun with the same ``output_dir``.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.claims import (
    anomalies,
    approvals,
    assignments,
    balances,
    closings,
    derived,
    estimates,
    forecasts,
    ledger,
    offices,
    projections,
    reserves,
    review,
    rollforward,
    worksheets,
)
from tallyhouse.claims.terms import FATALITY_TYPE
from tallyhouse.operators.batches import batch_of, iter_unmerged_years
from tallyhouse.operators.inserts import stage_table
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.stored import store
from tallyhouse.sources.tables import (
    read_validated_table,
    read_validated_tables,
    read_table,
    read_tables,
)

_CLAIM_RESERVE_TABLES = ("reserve", "claimant", "claim")


def reserve_review(
    spark: SparkSession, data_dir: str, repeat_per_claimant: bool = True
) -> DataFrame:
    """List the open claims that need a reserve review, with reserves by bucket."""
    tables = read_tables(
        spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff", "claim_codes"
    )
    return review.build_reserve_review(
        **tables, repeat_per_claimant=repeat_per_claimant
    )


def reserve_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reserve review lines without duplicating them per claimant."""
    tables = read_tables(
        spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff", "claim_codes"
    )
    lines = review.build_reserve_review(**tables, repeat_per_claimant=False)
    return lines.where(lines.claim_number.isNotNull())


def users_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per office, including offices with no users."""
    return offices.count_users_per_office(
        **read_tables(spark, data_dir, "claim_codes", "staff")
    )


def changes_per_user(
    spark: SparkSession, data_dir: str, office_id: int = 1
) -> DataFrame:
    """Count the reserve changes entered by each user in the given office."""
    tables = read_tables(spark, data_dir, "reserve", "staff", "claim_codes")
    return offices.count_changes_per_user(**tables, office_id=office_id)


def office_changes(
    spark: SparkSession, data_dir: str, office_name: str = "San Francisco"
) -> DataFrame:
    """Extract every reserve change entered in the given office."""
    tables = read_tables(spark, data_dir, "reserve", "staff", "claim_codes")
    return offices.get_office_changes(**tables, office_name=office_name)


def office_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reserves by office and bucket, with subtotals and a grand total."""
    tables = read_tables(
        spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff", "claim_codes"
    )
    return offices.compute_office_subtotals(**tables)


def largest_per_office(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` claims per office by total reserves."""
    tables = read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff")
    return offices.get_top_claims_per_office(**tables, k=k)


def caseload_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each examiner's reporting line, claim count and open claimant count."""
    return offices.caseload_by_reporting_line(
        **read_tables(spark, data_dir, "staff", "claim", "claimant")
    )


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claims and reserves for each user and their direct and indirect reports."""
    return offices.build_org_rollup(
        **read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff")
    )


def reserve_share(
    spark: SparkSession, data_dir: str, claim_number: str | None = None
) -> DataFrame:
    """Compute each reserve change's share of its claimant's total."""
    tables = read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES)
    return reserves.compute_reserve_share(**tables, claim_number=claim_number)


def reserve_with_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    claim_number: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List reserve changes with their claim number's total, rejecting ambiguous claim numbers."""
    tables = read_validated_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES)
    path = f"{resolve_output_dir(spark, output_dir)}/statement_totals"
    totals = reserves.store_statement_totals(
        **tables, path=path, claim_number=claim_number, strict=strict
    )
    return reserves.build_reserve_statement(tables["reserve"], totals)


def bucket_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot reserves to one row per claimant and one column per bucket."""
    return reserves.pivot_by_bucket(
        **read_tables(spark, data_dir, "reserve", "claim_codes")
    )


def development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reserve development triangle by opening year and development year."""
    tables = read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES, "claim_codes")
    return reserves.build_development_triangle(**tables)


def ultimate_projection(
    spark: SparkSession, data_dir: str, valuation_year: int = 2019
) -> DataFrame:
    """Project ultimate reserves and the unbooked amount for each opening year."""
    return projections.project_ultimate_reserves(
        development_triangle(spark, data_dir), valuation_year
    )


def approval_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each open claim at its examiner's limit to the nearest superior who can approve it."""
    return approvals.route_approvals(
        **read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff")
    )


def time_to_close(
    spark: SparkSession, data_dir: str, as_of: date | str = "12/31/2019"
) -> DataFrame:
    """Compute time to close per office, accounting for claims that are still open."""
    tables = read_tables(spark, data_dir, "claim", "claim_log", "staff")
    return closings.compute_time_to_close(**tables, as_of=as_of)


def reserve_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reserve type's root and roll up the reserves in the type's subtree."""
    return reserves.build_reserve_type_rollup(
        **read_tables(spark, data_dir, "claim_codes", "reserve")
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claimant's running balance after every reserve change."""
    return balances.compute_running_balance(read_table(spark, data_dir, "reserve"))


def reserve_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly rollforward per examiner, separating booked changes from transfers."""
    tables = read_tables(spark, data_dir, "reserve", "claimant", "claim_log")
    return rollforward.build_reserve_rollforward(**tables)


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes that caused a claimant's reserves to reach the examiner's limit."""
    return balances.find_limit_breaches(
        **read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES, "staff")
    )


def double_entries(
    spark: SparkSession, data_dir: str, within_seconds: float = 60
) -> DataFrame:
    """Flag duplicate reserve changes, which inflate totals."""
    return balances.find_duplicate_entries(
        read_table(spark, data_dir, "reserve"), within_seconds
    )


def current_examiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every claim's current examiner in the change log."""
    return assignments.current_examiner(read_table(spark, data_dir, "claim_log"))


def examiner_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each claim's examiner from the change log and store the result."""
    synced = assignments.sync_examiners(
        **read_validated_tables(spark, data_dir, "claim", "claim_log")
    )
    return store(synced, f"{resolve_output_dir(spark, output_dir)}/claim")


def examiner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each claim's examiner assignment history with validity intervals."""
    return assignments.build_examiner_history(read_table(spark, data_dir, "claim_log"))


def changes_by_assigned_examiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reserve change to the examiner assigned to the claim at the time."""
    tables = read_tables(spark, data_dir, "reserve", "claimant", "claim_log")
    return assignments.changes_by_assigned_examiner(**tables)


def log_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove exact duplicates from the change log and store the result."""
    entries = read_validated_table(spark, data_dir, "claim_log").distinct()
    return store(entries, f"{resolve_output_dir(spark, output_dir)}/claim_log")


def first_last_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's first and last published medical estimates."""
    return worksheets.first_last_medical(read_table(spark, data_dir, "reserving_tool"))


def first_last_medical_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and last medical estimates using windows; suits claims with few publishes."""
    reserving_tool = read_table(spark, data_dir, "reserving_tool")
    return worksheets.first_last_medical(reserving_tool, use_windows=True)


def publish_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims by the days between their first and last publish."""
    return worksheets.publish_span(read_table(spark, data_dir, "reserving_tool"))


def publish_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each claim's medical estimate at every publish."""
    return worksheets.publish_timeline(read_table(spark, data_dir, "reserving_tool"))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the last published medical estimates with the booked medical reserves."""
    tables = read_tables(
        spark, data_dir, "reserving_tool", *_CLAIM_RESERVE_TABLES, "claim_codes"
    )
    return worksheets.publish_reconciliation(**tables)


def as_of_snapshot(
    spark: SparkSession, data_dir: str, as_of: date | str = "1/1/2019"
) -> DataFrame:
    """Report when each claim was last published and last assigned, as of the given date."""
    tables = read_tables(spark, data_dir, "claim", "reserving_tool", "claim_log")
    return worksheets.as_of_snapshot(**tables, as_of=as_of)


def patient_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage total reserves by claim number and patient name."""
    incurred = derived.incurred_by_claimant(
        **read_validated_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/patient_totals"
    return stage_table(
        derived.patient_totals(incurred), derived.PATIENT_TOTALS_SCHEMA, path
    ).read()


def largest_publishes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Stage the top ``k`` published worksheets by total reserve."""
    top_publishes = derived.largest_publishes(
        read_validated_table(spark, data_dir, "reserving_tool"), k
    )
    path = f"{resolve_output_dir(spark, output_dir)}/largest_publishes"
    return stage_table(top_publishes, derived.LARGEST_PUBLISHES_SCHEMA, path).read()


def total_incurred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load total reserves per claimant into a session table with a key constraint."""
    incurred = derived.incurred_by_claimant(
        **read_validated_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES)
    )
    table_name = f"total_incurred_{uuid4().hex}"
    path = f"{resolve_output_dir(spark, output_dir)}/{table_name}"
    with derived.create_total_incurred_table(spark, table_name, path) as table:
        table.insert(derived.total_incurred(incurred))
        return table.read()


def worst_case(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a worst-case medical reserve for every worksheet."""
    path = f"{resolve_output_dir(spark, output_dir)}/medical_cases"
    reserving_tool = read_validated_table(spark, data_dir, "reserving_tool")
    return derived.store_medical_cases(reserving_tool, path).read()


def best_case(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored worst cases with a best-case column computed on read."""
    return derived.with_best_case(worst_case(spark, data_dir, output_dir))


def best_case_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a best-case column to the stored worst cases and backfill it from the worksheets."""
    reserving_tool = read_validated_table(spark, data_dir, "reserving_tool")
    path = f"{resolve_output_dir(spark, output_dir)}/medical_cases"
    cases_table = derived.store_medical_cases(reserving_tool, path)
    derived.backfill_best_case(cases_table, reserving_tool)
    return cases_table.read()


def add_reserve_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    description: str = "fatality misc",
    parent_id: int = FATALITY_TYPE,
) -> DataFrame:
    """Insert a new reserve type into a stored copy of the reserve types."""
    path = f"{resolve_output_dir(spark, output_dir)}/reserve_types"
    types_table = derived.store_reserve_types(
        read_validated_table(spark, data_dir, "claim_codes"), path
    )
    derived.add_reserve_type(types_table, description, parent_id)
    return types_table.read()


def batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all derived claim tables in one restartable run and report control totals."""
    return derived.build_all(spark, data_dir, resolve_output_dir(spark, output_dir))


def ledger_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "initial",
) -> DataFrame:
    """Load a batch of reserve changes into a month-partitioned ledger and report control totals."""
    table = ledger.open_ledger(spark, f"{resolve_output_dir(spark, output_dir)}/ledger")
    tables = read_validated_tables(
        spark, data_dir, "reserve", "claimant", "claim_codes", "staff"
    )
    ledger.load_ledger(table, batch_of(delivery, tables["reserve"]), **tables)
    return ledger.ledger_control_totals(table)


def total_incurred_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge yearly batches of reserve changes into the stored claimant totals."""
    path = f"{resolve_output_dir(spark, output_dir)}/claimant_totals"
    totals = ledger.open_claimant_totals(spark, path)
    changes = ledger.select_claimant_changes(
        read_validated_table(spark, data_dir, "reserve")
    )
    aggregate_by_year = partial(ledger.delivery_totals, by=["year"])
    for batch, batch_totals in iter_unmerged_years(
        changes, totals, "loaded_at", "reserve_id", aggregate_by_year
    ):
        ledger.merge_claimant_totals(totals, batch_totals, batch)
    return totals.read()


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of change amounts per bucket, for setting review thresholds."""
    return estimates.estimate_amount_quantiles(
        **read_tables(spark, data_dir, "reserve", "claim_codes")
    )


def distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claimants with reserve changes per month, per year and overall."""
    return estimates.estimate_distinct_claimants(read_table(spark, data_dir, "reserve"))


def medical_forecast(
    spark: SparkSession, data_dir: str, learn_before: date | str = "1/1/2019"
) -> DataFrame:
    """Predict recent claims' last medical estimates from their first worksheets."""
    return forecasts.medical_forecast(
        read_table(spark, data_dir, "reserving_tool"), learn_before
    )


def reopen_risk(
    spark: SparkSession, data_dir: str, learn_before: date | str = "1/1/2019"
) -> DataFrame:
    """Predict the reopen probability for recent claimants."""
    tables = read_tables(spark, data_dir, *_CLAIM_RESERVE_TABLES)
    return forecasts.reopen_risk(**tables, learn_before=learn_before)


def unusual_changes(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Rank the reserve changes whose amounts are outliers for their type, claimant and user."""
    tables = read_tables(spark, data_dir, "reserve", "claimant", "claim_codes")
    return anomalies.unusual_changes(**tables, min_score=min_score)
