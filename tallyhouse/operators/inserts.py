"""Inserts into typed tables: positional inserts, literal values and row validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.operators.batches import batch_of, prepare_batch
from tallyhouse.operators.integrity import (
    IntegrityError,
    Rule,
    length_rules,
    require_primary_key,
    validate_rows,
)
from tallyhouse.plans.checkpoints import ScratchSpace, resolve_output_dir
from tallyhouse.sources.schemas import to_storage_schema
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.sources.tables import SchemaMismatchError


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match ``schema`` by position, ignoring their original names."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"{len(df.columns)} columns given for {', '.join(schema.names)}"
        )
    cast_columns = (
        col(field.name).cast(field.dataType) for field in to_storage_schema(schema)
    )
    return df.toDF(*schema.names).select(*cast_columns)


def insert(
    table: StoredTable,
    df: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    strict: bool = False,
    overwrite: bool = False,
    batch: Batch | None = None,
) -> None:
    """Append rows by column position, enforcing ``rules`` and the table's varchar length limits.

    Invalid rows go to ``table.read_rejected()`` with the violated rule's ``sql_state`` and
    ``message``. No row is committed until the whole batch has been validated.
    With ``strict``, any invalid row raises ``IntegrityError`` instead, before anything is written.
    With ``overwrite``, the rows replace the table's existing contents.
    """
    if table.has_batch(batch, replacing=overwrite):
        return
    schema = table.schema
    df = cast_by_position(df, schema)
    rules = [*rules, *length_rules(schema)]
    write = table.replace if overwrite else table.append
    if not rules:
        write(df, batch)
        return
    validated_df = validate_rows(df, rules)
    is_rejected = col("sql_state").isNotNull()
    if strict and (
        violation := validated_df.where(is_rejected)
        .select("sql_state", "message")
        .first()
    ):
        raise IntegrityError(violation.sql_state, violation.message)
    write(validated_df, batch, reject_when=is_rejected)


def insert_batch_once(
    table: StoredTable,
    name: str,
    df: DataFrame,
    rules: Sequence[Rule],
    strict: bool = False,
) -> None:
    """Insert a batch idempotently. Reusing ``name`` for other rows raises ``BatchConflictError``."""
    # A strict insert reads the rows before writing them, so it cannot use observed metrics.
    df, batch = (df, batch_of(name, df)) if strict else prepare_batch(table, name, df)
    insert(table, df, rules, strict=strict, batch=batch)


def insert_values(
    table: StoredTable,
    values: Sequence[tuple],
    columns: Sequence[str] | None = None,
    batch: Batch | None = None,
) -> None:
    """Append literal rows atomically. Columns omitted from ``columns`` are set to null."""
    schema = to_storage_schema(table.schema)
    column_names = (
        schema.names if columns is None else [schema[name].name for name in columns]
    )

    def to_typed_struct(row: tuple) -> Column:
        row_dict = dict(zip(column_names, row, strict=True))
        return struct(
            *(lit(row_dict.get(field.name)).cast(field.dataType) for field in schema)
        )

    if values:
        inline_rows = inline(array(*(to_typed_struct(row) for row in values)))
        insert(
            table, table.spark.range(1).select(inline_rows), strict=True, batch=batch
        )


def insert_outcomes(table: StoredTable) -> DataFrame:
    """Return all accepted and rejected rows, with an ``accepted`` flag and any rejection reason."""
    accepted_df = table.read().withColumn("accepted", lit(True))
    rejected_df = table.read_rejected().withColumn("accepted", lit(False))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def stage_table(
    df: DataFrame, schema: StructType, path: str | None = None
) -> StoredTable:
    """Create a typed table, by default in the checkpoint directory, and overwrite it with ``df``."""
    table = StoredTable.create(
        df.sparkSession, resolve_output_dir(df.sparkSession, path), schema
    )
    insert(table, df, overwrite=True)
    return table


class SessionTable:
    """A typed table registered as a temporary view for the duration of a ``with`` block.

    Data is stored at ``path`` or in the checkpoint directory, so its DataFrames outlive the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        primary_key: Sequence[str] = (),
        path: str | None = None,
    ) -> None:
        self.name = name
        self._quoted_name = "`" + name.replace("`", "``") + "`"
        self._spark = spark
        self._primary_key = primary_key
        self._table = StoredTable.create(spark, resolve_output_dir(spark, path), schema)

    def __enter__(self) -> SessionTable:
        self._table.read().createTempView(self._quoted_name)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.catalog.dropTempView(self.name)

    def insert(self, df: DataFrame) -> None:
        """Append rows by column position. Nothing is written on a primary key violation."""
        with ScratchSpace(self._spark) as scratch:
            if self._primary_key:
                df = scratch.save(cast_by_position(df, self._table.schema))
                require_primary_key(
                    self._table.read().unionByName(df), self._primary_key
                )
            insert(self._table, df)
        self._table.read().createOrReplaceTempView(self._quoted_name)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._spark.table(self._quoted_name)

    def read_rejected(self) -> DataFrame:
        """Return the rows rejected for exceeding a varchar length limit."""
        return self._table.read_rejected()
