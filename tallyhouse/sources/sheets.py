"""Read and write spreadsheet exports: UTF-8 CSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, when
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import TEXT, build_schema

# Spreadsheet CSV dialect: quotes are doubled; backslashes and surrounding whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_ragged_row"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder, with the column names as headers and nulls as empty cells."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, headers: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read CSV files under ``path``, mapping ``headers`` to ``schema`` by position.

    A header mismatch fails the job. Malformed rows, which have the wrong number of cells or a
    value that cannot be cast, are retained: ``problem`` describes the error and ``raw_cells``
    holds the original values. Both are null for valid rows.

    Cells may contain line breaks, so Spark reads each file in a single task. Split large exports
    into multiple files.
    """
    raw_df = (
        spark.read.schema(
            build_schema(**dict.fromkeys([*headers, _CORRUPT_RECORD_COLUMN], TEXT))
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            recursiveFileLookup=True,
        )
        .options(columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, columnPruning=False)
        .csv(path)
        .toDF(*schema.names, _CORRUPT_RECORD_COLUMN)
    )
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    error_message = when(
        corrupt_record.isNotNull(),
        concat(lit("Wrong number of cells: "), corrupt_record),
    )
    for header, field in zip(headers, schema, strict=True):
        cast_failed = col(field.name).isNotNull() & typed_columns[field.name].isNull()
        error_message = error_message.when(
            cast_failed, f"{header} does not fit {field.dataType.simpleString()}"
        )
    return raw_df.select(
        *(column.alias(name) for name, column in typed_columns.items()),
        error_message.alias("problem"),
        array(*schema.names).alias("raw_cells"),
    ).withColumn("raw_cells", when(col("problem").isNotNull(), col("raw_cells")))
