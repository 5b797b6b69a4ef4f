"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.hot_keys import MIN_ROWS_SETTING
from tallyhouse.sources.schemas import SCHEMAS

# Force small inputs through the large-data code paths: disable automatic broadcast joins and
# split any key with a significant share of the rows.
LARGE_DATA_CONF = {
    MIN_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from noon on Monday, 1 January 2018."""
    return datetime(2018, 1, 1, 12) + timedelta(**offset)


def records(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build one dict per tuple, keyed by the space-separated ``columns``.

    Keyword arguments are added to every record and override columns of the same name.
    """
    return [dict(zip(columns.split(), row, strict=True)) | defaults for row in values]


def _to_arrow_table(schema: StructType, records: Sequence[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)

    def coerce_value(name: str, value: object) -> object:
        is_decimal = value is not None and pa.types.is_decimal(
            arrow_schema.field(name).type
        )
        return Decimal(str(value)) if is_decimal else value

    records = [
        {name: coerce_value(name, value) for name, value in record.items()}
        for record in records
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, columns: str, *values: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], records), SCHEMAS[name])


def write_tables(data_dir: Path, **records: Sequence[dict]) -> str:
    """Append a Parquet file to each given input table; others get an empty file if they have none."""
    for name, schema in SCHEMAS.items():
        table_path = data_dir / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        file_count = len(list(table_path.iterdir()))
        if name in records or not file_count:
            # Write then rename, so a running stream never sees a partial file.
            pq.write_table(
                _to_arrow_table(schema, records.get(name, [])),
                table_path / "_unfinished",
            )
            (table_path / "_unfinished").rename(table_path / f"{file_count}.parquet")
    return str(data_dir)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(result: DataFrame | Sequence[tuple]) -> Counter:
    """Collect the rows into a multiset for order-insensitive comparison."""
    return Counter(rows(result) if isinstance(result, DataFrame) else result)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once an action has run."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect`` with the DataFrame's physical plan before each Parquet write."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        inspect(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count") / F.sum("count")).first()[0]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the query, within float tolerance."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    actual = rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        return (
            (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
        )

    return [value_sort_key(value) for value in row], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
