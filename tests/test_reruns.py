"""Rerunning a job on changed input loads the new rows or raises; it never silently skips them."""

import inspect

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import get_all_jobs, load_equivalent_sql
from tallyhouse.claims import jobs as claims
from tallyhouse.operators import batches
from tallyhouse.operators.batches import batch_of
from tallyhouse.social import jobs as social
from tallyhouse.sources.stored import BatchConflictError
from tallyhouse.sources.tables import SchemaMismatchError
from tallyhouse.streaming import jobs as streaming
from tests.support import assert_matches_sql, at, create_df, records, write_tables

WRITER_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "output_dir" in inspect.signature(job).parameters
    and name != "admissions.results_import"
}


def deliver(input_dir, row_id, event_time=at()):
    """Append synthetic rows to each incremental source table, with IDs derived from ``row_id``."""
    events = [
        (3 * row_id, "follow"),
        (3 * row_id + 1, "unfollow"),
        (3 * row_id + 2, "follow"),
    ]
    return write_tables(
        input_dir,
        accounts=records("id age", (row_id, 17)),
        activity=records(
            "event_id kind",
            *events,
            user_id=0,
            followee_id=row_id,
            created_at=event_time
        ),
        claim=records("claim_id", (row_id,)),
        claimant=records("claimant_id claim_id patient_id", (row_id, row_id, row_id)),
        reserve=records(
            "reserve_id claimant_id reserve_amount loaded_at",
            (row_id, 0, 5, event_time),
        ),
        reserving_tool=records(
            "reserving_tool_id medical_amount is_published", (row_id, 8, True)
        ),
    )


@pytest.mark.parametrize(
    "job",
    [
        claims.ledger_load,
        social.guard_adult,
        social.guard_self_follow,
        social.capture_unfollows,
    ],
)
def test_changed_input_requires_new_batch_name(spark, tmp_path, job):
    job(spark, deliver(tmp_path / "in", 1), tmp_path / "out")
    combined_dir = deliver(tmp_path / "in", 2)
    with pytest.raises(BatchConflictError, match="'initial'"):
        job(spark, combined_dir, tmp_path / "out")
    result = job(
        spark, deliver(tmp_path / "next", 2), tmp_path / "out", delivery="second"
    )
    assert_matches_sql(result, load_equivalent_sql(job), combined_dir)


def test_purge_does_not_resume_on_changed_input(spark, tmp_path):
    social.purge_minors(spark, deliver(tmp_path / "in", 1), tmp_path / "out")
    with pytest.raises(BatchConflictError):
        social.purge_minors(spark, deliver(tmp_path / "in", 2), tmp_path / "out")


@pytest.mark.parametrize("job", [claims.total_incurred_upsert, social.follows_merge])
def test_late_row_in_merged_year_raises_conflict(spark, tmp_path, job):
    job(spark, deliver(tmp_path / "in", 1), tmp_path / "out")
    with pytest.raises(BatchConflictError, match="year 2018"):
        job(spark, deliver(tmp_path / "in", 2, at(hours=-1)), tmp_path / "out")


@pytest.mark.parametrize("job", [claims.total_incurred_upsert, social.follows_merge])
def test_late_row_in_earlier_unmerged_year_raises_before_any_write(
    spark, tmp_path, job
):
    job(spark, deliver(tmp_path / "in", 1), tmp_path / "out")
    deliver(tmp_path / "in", 3, at(days=400))
    data_dir = deliver(tmp_path / "in", 2, at(days=-30))
    paths_before = set(tmp_path.glob("out/**"))
    with pytest.raises(BatchConflictError, match="year 2017 has new rows"):
        job(spark, data_dir, tmp_path / "out")
    assert set(tmp_path.glob("out/**")) == paths_before
    assert_matches_sql(
        job(spark, data_dir, tmp_path / "anew"), load_equivalent_sql(job), data_dir
    )


def test_late_follow_from_earlier_year_cannot_restore_unfollowed_pair(spark, tmp_path):
    def merge_event(*event):
        events = records("event_id kind created_at", event, user_id=1, followee_id=2)
        return social.follows_merge(
            spark, write_tables(tmp_path, activity=events), tmp_path / "out"
        )

    assert merge_event(2, "unfollow", at()).isEmpty()
    with pytest.raises(BatchConflictError):
        merge_event(1, "follow", at(days=-30))


@pytest.mark.parametrize(
    "job",
    [
        claims.batch_run,
        claims.worst_case,
        social.follows_merge,
        social.guard_adult,
        social.guard_self_follow,
    ],
)
@pytest.mark.parametrize("is_empty", [False, True])
def test_unchanged_input_writes_nothing(spark, tmp_path, job, is_empty):
    data_dir = (
        write_tables(tmp_path / "in") if is_empty else deliver(tmp_path / "in", 1)
    )
    job(spark, data_dir, tmp_path / "out")
    paths_before = set(tmp_path.rglob("*"))
    job(spark, data_dir, tmp_path / "out")
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "job", [claims.worst_case, social.guard_adult, social.guard_self_follow]
)
def test_first_write_skips_separate_fingerprint_scan(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(batches, "batch_of", None)
    assert not job(spark, deliver(tmp_path / "in", 1), tmp_path / "out").isEmpty()


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def make_batch(*values):
        return batch_of("any", create_df(spark, "a long, b long", *values))

    assert make_batch((1, None), (2, 3)) == make_batch((2, 3), (1, None))
    assert (
        len(
            {
                make_batch(),
                make_batch((1, None)),
                make_batch((None, 1)),
                make_batch((1, None), (1, None)),
            }
        )
        == 4
    )


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_missing_input_column_fails_before_writing_data(spark, tmp_path, name):
    data_dir = write_tables(tmp_path / "in")
    for file in (tmp_path / "in").glob("*/0.parquet"):
        pq.write_table(pq.read_table(file).remove_column(1), file)
    with pytest.raises(SchemaMismatchError, match="missing"):
        WRITER_JOBS[name](spark, data_dir, output_dir=tmp_path / "out")
    assert not list(tmp_path.glob("out/**/*.parquet"))


@pytest.mark.parametrize("job", [social.guard_adult, streaming.signup_guard])
def test_new_file_without_age_column_does_not_bypass_age_check(spark, tmp_path, job):
    data_dir = deliver(tmp_path / "in 100%", 1)
    accounts_dir = tmp_path / "in 100%" / "accounts.parquet"
    pq.write_table(
        pq.read_table(accounts_dir).drop_columns("age"), accounts_dir / "1.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="accounts.age"):
        job(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
