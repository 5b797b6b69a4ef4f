"""Size checks that do not scan the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_MIN_PARTITION_BYTES = 256 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast this DataFrame in a join."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def broadcast_if_small(lookup: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small; otherwise leave it to a shuffle join.

    Spark estimates a join's size as the product of its input sizes. If the lookup only joins
    ``sources`` on their unique keys, pass them too so that their combined size is checked instead.
    """
    size_bytes = sum(estimate_size_bytes(source) for source in sources or [lookup])
    return broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or a lower count for small inputs."""
    return min(
        get_shuffle_partitions(rows),
        estimate_size_bytes(rows) // _MIN_PARTITION_BYTES + 2,
    )
