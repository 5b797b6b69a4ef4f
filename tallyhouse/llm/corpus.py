"""Helpers for a corpus's input tables and the accompanying public vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    unhex,
)

from tallyhouse.plans.pruning import pruned_away, pruned_to
from tallyhouse.plans.sizing import MAX_BROADCAST_BYTES, estimate_size_bytes
from tallyhouse.sources.tables import SchemaMismatchError

TABLES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, cast to their declared types."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    missing = TABLES[name].keys() - {column.lower() for column in raw_df.columns}
    if missing:
        raise SchemaMismatchError(f"{name} lacks the columns {sorted(missing)}")
    return raw_df.select(
        *(col(column).cast(dtype) for column, dtype in TABLES[name].items())
    )


def is_held_out() -> Column:
    """Flag documents held out from training: a third by ID hash, plus any with a null ID."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))


def row_key() -> Column:
    """Build a document key by hashing both ID and text, since IDs may be null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, "text"))).alias("row_key")


def with_findings(
    docs: DataFrame, findings: DataFrame, only_if: Column | None = None
) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``row_key``, onto ``docs``.

    If ``findings`` is too large to broadcast, only documents that may match are shuffled. They are
    selected by the predicate ``only_if``, which must never evaluate to null, or by a bounded-size
    filter if no predicate is given.
    """
    join_key = temp_column_name()
    findings = findings.withColumnRenamed("row_key", join_key)
    keyed = docs.drop(*findings.columns).withColumn(join_key, row_key())
    if estimate_size_bytes(findings) <= MAX_BROADCAST_BYTES:
        return keyed.join(broadcast(findings), join_key, "left").drop(join_key)
    if only_if is None:
        candidates, unmatched = (
            prune(keyed, findings.select(join_key))
            for prune in (pruned_to, pruned_away)
        )
    else:
        candidates = keyed.where(only_if)
        unmatched = keyed.where(~only_if)
    null_columns = dict.fromkeys(findings.columns, lit(None))
    return (
        candidates.join(findings, join_key, "left")
        .drop(join_key)
        .union(unmatched.withColumns(null_columns).drop(join_key))
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a public vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Path(folder) / name
