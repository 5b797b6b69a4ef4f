"""Rating statistics updated incrementally from the review stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.ratings.terms import (
    mean_rating,
    rating_rollup_aggregates,
    rating_aggregates,
    review_rows,
)
from tallyhouse.sources.schemas import COUNT, DOUBLE, ID, TEXT, build_schema
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.streaming.feed import StreamingTableWriter, deduplicate_stream

# The last two columns are running totals used to update the mean incrementally.
SERIES_RATINGS = build_schema(
    series_id=ID,
    title=TEXT,
    review_count=COUNT,
    avg_rating=DOUBLE,
    rating_count=COUNT,
    tenths=COUNT,
)


def series_ratings(
    activity: DataFrame, series: DataFrame, path: str
) -> StreamingTableWriter:
    """Maintain each series' review count and mean rating, ignoring duplicates however late."""
    table = StoredTable.create(
        activity.sparkSession, path, SERIES_RATINGS, key=["series_id"]
    )
    titles = series.select(col("id").alias("series_id"), "title")

    def process_batch(reviews: DataFrame, batch: Batch) -> None:
        batch_totals = reviews.groupBy("series_id").agg(*rating_aggregates())
        totals = (
            table.read(matching=batch_totals.select("series_id"))
            .select(*batch_totals.columns)
            .union(batch_totals)
            .groupBy("series_id")
            .agg(*rating_rollup_aggregates())
            .join(titles, "series_id")
        )
        table.upsert(totals.withColumn("avg_rating", mean_rating()), batch)

    review_events = review_rows(activity).where(col("series_id").isNotNull())
    return StreamingTableWriter(
        deduplicate_stream(review_events.select("event_id", "series_id", "rating")),
        table,
        process_batch,
    )
