"""Load the yearly result sheets into one typed table."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.sheets import read_csv
from tallyhouse.sources.stored import StoredTable

# A sheet is a CSV directory named for its school year, e.g. "Results 2017-18", with these headers.
SHEET_PREFIX = "Results "
SHEET_HEADERS = {
    "Student Id": "student_id",
    "Timestamp": "submitted_at",
    "Entering Grade Level": "entering_grade_level",
    "Overall Score": "overall_score",
    "School Preferences": "school_preferences",
    "School Assigned": "school_assigned",
}


def sheet_name(school_year: str, prefix: str = SHEET_PREFIX) -> str:
    """Return a sheet's directory name, with the school year URL-encoded, e.g. ``2017%2F18``."""
    return prefix + quote(school_year, safe=" ")


def import_sheets(
    spark: SparkSession, sheets_dir: str, path: str, prefix: str = SHEET_PREFIX
) -> StoredTable:
    """Overwrite the table at ``path`` with the sheets in ``sheets_dir``, partitioned by year.

    Malformed rows are available from ``read_rejected()`` with their ``problem`` and ``raw_cells``.
    Invalid headers, or a directory without sheets, fail the import and leave the table unchanged.
    """
    sheet_names = [
        name for name in Folder(spark, sheets_dir).names() if name.startswith(prefix)
    ]
    if not sheet_names:
        raise FileNotFoundError(
            f"{sheets_dir} has no folder whose name starts with {prefix!r}"
        )
    schema = SCHEMAS["school_results"]
    csv_schema = StructType([schema[column] for column in SHEET_HEADERS.values()])

    def read_sheet(name: str) -> DataFrame:
        sheet_path = escape_glob(f"{sheets_dir}/{name}")
        df = read_csv(spark, sheet_path, list(SHEET_HEADERS), csv_schema)
        return df.withColumn("school_year", lit(unquote(name.removeprefix(prefix))))

    table = StoredTable.create(
        spark, path, schema, partition_by=["school_year"], deferred=True
    )
    results = reduce(DataFrame.union, map(read_sheet, sheet_names))
    table.replace(results, reject_when=col("problem").isNotNull())
    return table
