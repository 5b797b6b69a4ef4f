"""Tests that journal lookups return each key's full history and prune reads for small key sets."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, xxhash64

from tallyhouse.session import settings
from tallyhouse.streaming.journal import Journal, get_covering_ranges
from tests.support import rows


def create_journal(spark, path, num_events):
    events_df = spark.range(num_events).withColumn("moment", timestamp_seconds("id"))
    journal = Journal(events_df, ["id"], "moment", str(path))
    journal.record(
        events_df.withColumns({"_batch": lit(1), "_needs": lit(None).cast("int")})
    )
    return journal


def read_key_history(journal, num_keys):
    pointers_df = journal.stream.where(col("id") < num_keys).withColumn(
        "_needs", lit(1)
    )
    return journal.record(pointers_df.withColumn("_batch", lit(None).cast("int")))


@pytest.mark.parametrize(
    ("keys", "most_covered"), [(0, 0), (1, 0), (128, 0.0002), (200, 0.1), (50_000, 1)]
)
def test_covering_ranges_include_all_hashes_with_bounded_count_and_coverage(
    spark, keys, most_covered
):
    ranges = get_covering_ranges(spark.range(keys), xxhash64("id"))
    bounds = [bound for hash_range in ranges for bound in hash_range]
    assert len(ranges) <= min(keys, 128) and bounds == sorted(bounds)
    for (key_hash,) in rows(spark.range(keys).select(xxhash64("id"))):
        assert any(low <= key_hash <= high for low, high in ranges)
    assert sum(high - low for low, high in ranges) / 2**64 <= most_covered


def test_lookup_returns_full_history_when_keys_exceed_range_limit(spark, tmp_path):
    history_df = read_key_history(create_journal(spark, tmp_path, 50_000), 1_000)
    assert {row.id for row in history_df.collect()} >= set(range(1_000))


def test_small_lookup_bytes_read_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path
):
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    bytes_read = []
    for num_events in (500_000, 5_000_000):
        history_df = read_key_history(
            create_journal(spark, tmp_path / str(num_events), num_events), 8
        )
        bytes_before = storage_stats.get("file").getLong("bytesRead")
        # Hadoop does not count the bytes of vectored reads.
        with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            assert len(history_df.collect()) == 8
        bytes_read.append(storage_stats.get("file").getLong("bytesRead") - bytes_before)
    # Allow some tolerance: page indexes grow slightly, and file boundaries are based on sampling.
    assert 0 < bytes_read[1] < 1.5 * bytes_read[0]
