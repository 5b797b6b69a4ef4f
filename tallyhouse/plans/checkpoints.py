"""Durable checkpoints for intermediate results that survive executor loss.

Results are written as Parquet to the shared directory set by ``spark.checkpoint.dir``. Besides
truncating the lineage, this gives later steps column pruning and accurate sizes for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import settings
from tallyhouse.sources.files import TemporaryFolder, Folder, write_new

# Once a result is written, its upstream shuffle files are no longer needed for recomputation.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "enclosing_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_local_temp_dir().name}"


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(chosen)
        if chosen
        else f"{get_checkpoint_dir(spark)}/tallyhouse-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and return a DataFrame that reads them back."""
    if scratch := _active_scratch.get():
        return scratch.save(rows)
    return _write_and_read_back(
        rows, resolve_output_dir(rows.sparkSession), rows.sparkSession
    )


def leaves_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and delete its other checkpoints."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with ScratchSpace(input_df.sparkSession) as scratch:
            token = _active_scratch.set(scratch)
            try:
                result_df = compute(*args, **kwargs)
            finally:
                _active_scratch.reset(token)
            return materialize(result_df)

    return wrapper


class ScratchSpace:
    """Temporary storage for intermediate results, cleaned up when the ``with`` block ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.dispose()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
        return _write_and_read_back(
            rows, f"{self._folder.path}/{uuid4().hex}", self._spark
        )

    def save_split(self, rows: DataFrame, partition_col: str) -> dict[str, DataFrame]:
        """Write ``rows`` partitioned by an integer column and return one DataFrame per value."""
        path = f"{self._folder.path}/{uuid4().hex}"
        prefix = f"{partition_col}="
        write_new(rows, path, [partition_col])
        reader = self._spark.read.schema(rows.drop(partition_col).schema)
        return {
            name.removeprefix(prefix): reader.parquet(f"{path}/{name}")
            for name in Folder(self._spark, path).names()
            if name.startswith(prefix)
        }


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is removed when this process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def _write_and_read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, only_unset=True):
        write_new(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
