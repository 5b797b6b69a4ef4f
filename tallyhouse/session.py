"""SparkSession helpers for standalone runs. Jobs also accept any existing session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing a Python stack trace for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(extra_conf or {})}).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str], only_unset: bool = False
) -> Iterator[None]:
    """Temporarily override session config. With ``only_unset``, skip keys that are already set."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    if only_unset:
        original_conf = {
            key: value for key, value in original_conf.items() if value is None
        }
    for key in original_conf:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
