"""Tests that jobs avoid redundant scans, shuffles and hot-key probes, and delete unused checkpoints."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tallyhouse.claims import jobs as claims
from tallyhouse.operators.groups import repeat_rows_with_shuffle, repeat_rows
from tallyhouse.plans import hot_keys
from tallyhouse.plans.pruning import pruned_to
from tallyhouse.quality import jobs as quality
from tallyhouse.ratings import jobs as ratings
from tallyhouse.social import jobs as social
from tests.support import create_df, physical_plan, rows


def test_foreign_key_audit_scans_each_table_once_and_shuffles_once(spark, hostile_dir):
    plan = physical_plan(quality.foreign_keys(spark, hostile_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (10, 1)


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (claims.current_examiner, 2, 3),
        (claims.first_last_medical, 2, 1),
        (ratings.unreviewed, 2, 3),
    ],
)
def test_repeating_rows_does_not_duplicate_scans_or_shuffles(
    spark, hostile_dir, job, scans, shuffles
):
    plan = physical_plan(job(spark, hostile_dir))
    assert (plan.count("FileScan"), plan.count(" Exchange")) == (scans, shuffles)


def test_repeat_rows_with_shuffle_returns_sorted_rows(spark):
    repeat_counts = create_df(
        spark, "name string, n long", ("c", 2), ("a", 25_000), ("d", 0), ("b", 1)
    )
    expected = [
        (name, n + 1)
        for name, count in sorted(rows(repeat_counts))
        for n in range(count)
    ]
    assert (
        rows(repeat_rows_with_shuffle(repeat_counts, "n", order=["name"])) == expected
    )


def test_repeat_rows_preserves_partition_for_small_counts(spark):
    repeat_counts = spark.range(40, numPartitions=4).select(
        spark_partition_id().alias("home"), "id"
    )
    same_partition = repeat_rows(repeat_counts, "id").select(
        col("home") == spark_partition_id()
    )
    assert rows(same_partition) == [(True,)] * sum(range(40))


def test_limit_breaches_probes_hot_claimant_keys_once(
    spark, hostile_dir, as_if_huge, monkeypatch
):
    probed_columns = []
    find_hot_keys = hot_keys._heaviest
    monkeypatch.setattr(
        hot_keys,
        "_heaviest",
        lambda *args: probed_columns.extend(args[1]) or find_hot_keys(*args),
    )
    claims.limit_breaches(spark, hostile_dir)
    assert probed_columns.count("claimant_id") == 1


def test_pruning_uses_broadcast_join_and_keeps_all_matches_with_few_false_positives(
    spark, as_if_huge
):
    pruned = pruned_to(spark.range(1_000_000), spark.range(50_000))
    assert "BroadcastHashJoin" in physical_plan(pruned)
    matched_count, total_count = pruned.agg(
        count_if(col("id") < 50_000), F.count("*")
    ).first()
    assert matched_count == 50_000 and total_count < 60_000


@pytest.mark.parametrize(
    "job",
    [
        claims.approval_routing,
        claims.changes_by_assigned_examiner,
        claims.ledger_load,
        claims.org_rollup,
        claims.reopen_risk,
        claims.unusual_changes,
        ratings.predict,
        social.follow_suggestions,
    ],
)
def test_job_deletes_checkpoints_not_read_by_result(spark, hostile_dir, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    input_files = " ".join(job(spark, hostile_dir).inputFiles())
    assert [
        path
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        if path.name not in input_files
    ] == []
