"""Prune a large table at scan time, dropping rows that cannot match a batch's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

# Caps the broadcast size regardless of the number of keys in a batch.
_HASH_VALUES = 1 << 23


def pruned_to(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of ``keys``, plus some false positives, without a shuffle.

    The false positive rate grows gradually with the number of keys: about one in eight per million
    keys.
    """
    return _join_on_key_hash(rows, keys, "left_semi")


def pruned_away(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``pruned_to`` drops, none of which matches a row of ``keys``."""
    return _join_on_key_hash(rows, keys, "left_anti")


def _join_on_key_hash(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = pmod(F.hash(*keys.columns), lit(_HASH_VALUES))
    batch_hashes = broadcast(keys.select(key_hash.alias("_key_hash")).distinct())
    return rows.join(batch_hashes, key_hash == batch_hashes["_key_hash"], how)
