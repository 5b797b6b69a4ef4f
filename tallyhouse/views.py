"""Expose the tables as temporary views for ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.claims.terms import assignments, codes, publishes
from tallyhouse.ratings.terms import reviews
from tallyhouse.social.hashtags import explode_tags
from tallyhouse.social.terms import likes, live_follows
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_table

_CODE_KINDS = ("office", "claimant_type", "claim_status", "reserve_type")

# Derived views for each input table, built with the same transformations the jobs use.
_DERIVED_VIEWS: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "claim_codes": {kind: partial(codes, kind=kind) for kind in _CODE_KINDS},
    "claim_log": {"assignments": assignments},
    "reserving_tool": {"publishes": publishes},
    "photos": {
        "photo_tags": lambda photos: photos.select(
            photos.id.alias("photo_id"), explode_tags()
        )
    },
    "activity": {
        "likes": likes,
        "follows": live_follows,
        "reviews": lambda df: reviews(
            df, "user_id", "series_id", "rating", "created_at"
        ),
    },
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` and its derived views, and return the view names."""
    folder, views = Folder(spark, data_dir), {}
    for name in SCHEMAS:
        if folder.contains(f"{name}.parquet"):
            views[name] = read_table(spark, data_dir, name)
            for derived_name, transform in _DERIVED_VIEWS.get(name, {}).items():
                views[derived_name] = transform(views[name])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the tables and their derived views."""
    register_views(spark, data_dir)
    return spark.sql(statement)
