"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(29, 4)
RATING = DecimalType(2, 1)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_storage_schema(schema: StructType) -> StructType:
    """Convert ``varchar(n)`` fields to strings, as DataFrames and Parquet represent them."""
    return build_schema(
        **{
            field.name: (
                TEXT if isinstance(field.dataType, VarcharType) else field.dataType
            )
            for field in schema
        }
    )


SCHEMAS = {
    "claim_codes": build_schema(
        kind=TEXT,
        code_id=ID,
        description=TEXT,
        state=TEXT,
        parent_id=ID,
        flag=INTEGER,
        code=TEXT,
    ),
    "staff": build_schema(
        user_name=TEXT,
        title=TEXT,
        last_first_name=TEXT,
        supervisor=TEXT,
        office_id=ID,
        reserve_limit=MONEY,
    ),
    "claim": build_schema(
        claim_id=ID, claim_number=TEXT, examiner_code=TEXT, opened_on=TIMESTAMP
    ),
    "claimant": build_schema(
        claimant_id=ID,
        claim_id=ID,
        claimant_type_id=ID,
        claim_status_id=ID,
        reopened_date=TIMESTAMP,
        reopened_reason_id=ID,
        patient_id=ID,
        last_name=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
    ),
    "reserve": build_schema(
        reserve_id=ID,
        claimant_id=ID,
        reserve_type_id=ID,
        reserve_amount=MONEY,
        entered_by=TEXT,
        entered_on=TIMESTAMP,
        loaded_at=TIMESTAMP,
        note=TEXT,
    ),
    "claim_log": build_schema(
        pk=ID, field_name=TEXT, new_value=TEXT, entry_date=TIMESTAMP
    ),
    "reserving_tool": build_schema(
        reserving_tool_id=ID,
        claim_number=TEXT,
        entered_on=TIMESTAMP,
        is_published=BOOLEAN,
        medical_amount=MONEY,
        td_amount=MONEY,
        pd_amount=MONEY,
        expense_amount=MONEY,
    ),
    "school_results": build_schema(
        student_id=ID,
        school_year=TEXT,
        submitted_at=TIMESTAMP,
        entering_grade_level=INTEGER,
        overall_score=INTEGER,
        school_preferences=TEXT,
        school_assigned=TEXT,
    ),
    "series": build_schema(id=ID, title=TEXT, genre=TEXT),
    "accounts": build_schema(
        id=ID,
        username=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        created_at=TIMESTAMP,
        age=INTEGER,
    ),
    "photos": build_schema(
        id=ID, image_url=TEXT, user_id=ID, created_at=TIMESTAMP, tags=ArrayType(TEXT)
    ),
    "activity": build_schema(
        event_id=ID,
        kind=TEXT,
        user_id=ID,
        photo_id=ID,
        followee_id=ID,
        series_id=ID,
        rating=RATING,
        created_at=TIMESTAMP,
    ),
}
