"""Read the input tables from a data folder.

Each table is ``<data_dir>/<name>.parquet``, either one file or a folder of files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """The data does not match the table's declared schema."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by name, for use as keyword arguments."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run ``validate_schemas`` and then read the table, for jobs that persist their output."""
    validate_schemas(spark, data_dir, name)
    return read_table(spark, data_dir, name)


def read_validated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Validate and read input tables into a dict keyed by name, for use as keyword arguments."""
    return {name: read_validated_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    if not Folder(spark, data_dir).contains(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    validate_schemas(spark, data_dir, name)
    return (
        spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        # By default Spark skips files more than a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        # A plain path must be a folder, while a glob may also match a single file.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def validate_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type.

    Reading with a declared schema would silently fill a missing column with nulls. Only the first
    and last file of each table, sorted by path, are checked, to sample both an old export and a
    new one.
    """
    errors = set()
    for name in names:
        files = sorted(read_table(spark, data_dir, name).inputFiles())
        for file in {*files[:1], *files[-1:]}:
            file_dtypes = spark.read.parquet(escape_glob(unquote(file))).dtypes
            actual_types = {
                column.lower(): data_type for column, data_type in file_dtypes
            }
            for field in SCHEMAS[name]:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.add(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
    if errors:
        raise SchemaMismatchError("; ".join(sorted(errors)))
