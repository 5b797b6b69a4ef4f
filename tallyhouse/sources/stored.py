"""Versioned output tables in plain Parquet, with atomic and idempotent writes.

Spark cannot overwrite a folder that it is reading, and a retried append duplicates its rows. Each
write therefore goes to a new folder and is then committed by a small version file, which lists
the table's data folders and committed batches::

    <table>/data/_version=3/_attempt=<id>/_side=kept/*.parquet
    <table>/data/_version=3/_attempt=<id>/_side=rejected/*.parquet
    <table>/versions/0000000003.json

Files are never overwritten or deleted. A table supports a single writer and concurrent readers.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.plans.pruning import pruned_to
from tallyhouse.plans.sizing import will_broadcast
from tallyhouse.sources.files import Folder, write_new
from tallyhouse.sources.schemas import (
    COUNT,
    BOOLEAN,
    TEXT,
    build_schema,
    to_storage_schema,
)
from tallyhouse.sources.tables import SchemaMismatchError

_METADATA_SCHEMA = build_schema(
    _deleted=BOOLEAN, _version=COUNT, _attempt=TEXT, _side=TEXT
)

# Once a table has this many data folders, the small, recent ones are compacted into one.
MAX_FOLDERS = 16


class Batch(NamedTuple):
    """An idempotency key, so that a table commits a write only once.

    A one-off batch has a name and a content ``fingerprint``. Batches that share a name, such as
    streaming micro-batches, must arrive in ``sequence`` order.
    """

    name: str
    sequence: int | list[int] = 0
    fingerprint: str | None = None


class BatchConflictError(ValueError):
    """The batch was already committed with different data, so it is unsafe to apply or skip."""

    def __init__(self, path: str, name: str) -> None:
        super().__init__(
            f"{path} took other rows as the batch {name!r}; "
            "deliver only the new rows under a new name, or build the table in a new folder"
        )


@dataclasses.dataclass(frozen=True)
class _Version:
    """The table metadata stored in one version file."""

    number: int
    schema: dict
    rejected_schema: dict
    key: list[str]
    partition_by: list[str]
    folders: list[str]
    batches: dict[str, int | list[int]]
    fingerprints: dict[str, str | None] = dataclasses.field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class StoredTable:
    """A persistent table with schema enforcement and atomic, exactly-once writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._known = self._find_latest()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        deferred: bool = False,
    ) -> StoredTable:
        """Create an empty table, or open the existing table at ``path``.

        Use ``upsert`` for a table with a ``key`` and ``append`` for one without. A ``deferred``
        table is not visible to other readers until its first write commits.
        """
        table = cls(spark, path)
        if table._known is not None:
            table._require_columns(table.schema, schema)
            if table._known.key != list(key):
                raise SchemaMismatchError(
                    f"{path} already has the key {table._known.key}"
                )
            return table
        schema_json = schema.jsonValue()
        table._known = _Version(
            0, schema_json, schema_json, list(key), list(partition_by), [], {}
        )
        if not deferred:
            table._publish(table._known)
        return table

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.path.rpartition("/")[2]

    @property
    def schema(self) -> StructType:
        """The declared schema, including ``varchar`` lengths."""
        return self._current().columns

    def batches(self) -> dict[str, Batch]:
        """Return the last committed batch for each batch name."""
        version = self._current()
        return {
            name: Batch(name, sequence, version.fingerprints.get(name))
            for name, sequence in version.batches.items()
        }

    def has_batch(self, batch: Batch | None, replacing: bool = False) -> bool:
        """Return whether this batch has already been committed.

        A different fingerprint for the same name and sequence raises ``BatchConflictError``,
        unless ``replacing`` is set, since a full overwrite cannot duplicate rows.
        """
        committed = self.batches().get(batch.name) if batch else None
        if committed is None or committed.sequence < batch.sequence:
            return False
        if (
            committed.sequence > batch.sequence
            or committed.fingerprint == batch.fingerprint
        ):
            return True
        if replacing:
            return False
        raise BatchConflictError(self.path, batch.name)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result.

        ``matching`` restricts the result to the given values of one or more key columns. Other rows
        are pruned at the scan, so a merge shuffles little more than the rows it changes.
        """
        version = self._current()
        rows = self._scan(version, version.columns, "kept")
        if matching is None:
            return _get_live_records(rows, version)
        if will_broadcast(matching):
            return _get_live_records(
                rows.join(matching, matching.columns, "left_semi"), version
            )
        candidates_df = _get_live_records(pruned_to(rows, matching), version)
        return candidates_df.join(matching, matching.columns, "left_semi").select(
            *candidates_df.columns
        )

    def read_rejected(self) -> DataFrame:
        """Read the rows rejected by the writes in the current snapshot."""
        return self._rejected(self._current())

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        reject_when: Column | None = None,
    ) -> None:
        """Append rows, storing those that match ``reject_when`` as rejected in the same write.

        Rejected rows retain any extra columns of ``rows``, such as the rejection reason.
        """
        if self._current().key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._commit(rows, batch, reject_when, keep_folders=True)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        reject_when: Column | None = None,
    ) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table."""
        self._commit(rows, batch, reject_when, keep_folders=False)

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Insert, update or delete by key, writing only ``rows``, which must have unique keys."""
        version = self._current()
        if not version.key:
            raise ValueError(f"{self.path} has no key; use append")
        if delete_when is not None:
            rows = rows.select(*version.columns.names, delete_when.alias("_deleted"))
        self._commit(rows, batch, None, keep_folders=True)

    def compact(self) -> None:
        """Compact the whole table into one folder, which can be read without a shuffle."""
        version = self._current()
        self._advance(version, folders=[self._rewrite(version, self.read())])

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a column if it is missing. Existing rows read it as null and are not rewritten."""
        schema = self.schema
        if name in schema.names:
            self._require_columns(schema, build_schema(**{name: kind}))
        else:
            evolved_schema = StructType([*schema, StructField(name, kind)])
            self._advance(self._current(), schema=evolved_schema.jsonValue())

    def live_folders(self) -> list[str]:
        """Return the data folders in the current snapshot.

        A retention policy may expire the others once their readers have finished.
        """
        return [f"{self.path}/data/{folder}" for folder in self._current().folders]

    def _scan(self, version: _Version, schema: StructType, side: str) -> DataFrame:
        storage_schema = StructType([*to_storage_schema(schema), *_METADATA_SCHEMA])
        if not version.folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], storage_schema).limit(0)
        base_path = f"{self.path}/data"
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in version.folders))
            .where(col("_side") == side)
        )

    def _rejected(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.rejected_schema)
        return self._scan(version, schema, "rejected").select(*schema.names)

    def _fold_recent(self, version: _Version) -> None:
        """Compact recent folders, stopping at the oldest or one larger than all newer ones combined.

        A row's folder roughly doubles in size with each compaction, limiting write amplification.
        """
        sizes = [Folder(self.spark, folder).size() for folder in self.live_folders()]
        start = len(sizes) - 2
        while start > 1 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = dataclasses.replace(version, folders=version.folders[start:])
        rows = self._scan(to_compact, version.columns, "kept")
        rows = (
            _get_latest_records(rows, version)
            if version.key
            else rows.select(*version.columns.names)
        )
        self._advance(
            version, folders=[*version.folders[:start], self._rewrite(to_compact, rows)]
        )

    def _rewrite(self, version: _Version, valid_df: DataFrame) -> str:
        """Write ``valid_df`` and the version's rejected rows to a single new folder."""
        rejected_df = self._rejected(version).withColumn("_side", lit("rejected"))
        rows = valid_df.unionByName(rejected_df, allowMissingColumns=True)
        return self._write(version, rows, col("_side").isNotNull())

    def _commit(
        self,
        rows: DataFrame,
        batch: Batch | None,
        reject_when: Column | None,
        keep_folders: bool,
    ) -> None:
        if self.has_batch(batch, replacing=not keep_folders):
            return
        if keep_folders and len(self._current().folders) >= MAX_FOLDERS:
            self._fold_recent(self._current())
        version = self._current()
        folder = self._write(version, rows, reject_when)
        changes = {"folders": [*version.folders, folder] if keep_folders else [folder]}
        if batch is not None:
            changes["batches"] = {**version.batches, batch.name: batch.sequence}
            changes["fingerprints"] = {
                **version.fingerprints,
                batch.name: batch.fingerprint,
            }
        if reject_when is not None:
            changes["rejected_schema"] = rows.schema.jsonValue()
        self._advance(version, **changes)

    def _write(
        self, version: _Version, rows: DataFrame, reject_when: Column | None
    ) -> str:
        self._require_columns(rows.schema, version.columns)
        folder = f"_version={version.number + 1}/_attempt={uuid4().hex}"
        target_path = f"{self.path}/data/{folder}"
        if reject_when is None:
            write_new(rows, f"{target_path}/_side=kept", version.partition_by)
        else:
            labeled_df = rows.withColumn(
                "_side", when(reject_when, "rejected").otherwise("kept")
            )
            write_new(labeled_df, target_path, ["_side", *version.partition_by])
        return folder

    def _require_columns(self, actual: StructType, expected: StructType) -> None:
        actual_types = {
            field.name: field.dataType.simpleString()
            for field in to_storage_schema(actual)
        }
        mismatched_fields = [
            field.simpleString()
            for field in to_storage_schema(expected)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatched_fields:
            raise SchemaMismatchError(
                f"{self.path} needs the columns {', '.join(mismatched_fields)}"
            )

    def _current(self) -> _Version:
        self._known = self._known or self._find_latest()
        if self._known is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        while self._versions.contains(
            next_file := _version_file_name(self._known.number + 1)
        ):
            self._known = self._load(next_file)
        return self._known

    def _find_latest(self) -> _Version | None:
        version_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        return self._load(version_files[-1]) if version_files else None

    def _load(self, name: str) -> _Version:
        return _Version(**json.loads(self._versions.read_text(name)))

    def _advance(self, version: _Version, **changes: object) -> None:
        self._publish(
            dataclasses.replace(version, number=version.number + 1, **changes)
        )

    def _publish(self, version: _Version) -> None:
        content = json.dumps(dataclasses.asdict(version))
        self._versions.publish_text(_version_file_name(version.number), content)
        self._known = version


def _get_latest_records(rows: DataFrame, version: _Version) -> DataFrame:
    """Return the latest record for each key, which may be a tombstone."""
    value_columns = [
        name for name in [*version.columns.names, "_deleted"] if name not in version.key
    ]
    latest_values = (max_by(name, "_version").alias(name) for name in value_columns)
    return rows.groupBy(*version.key).agg(*latest_values)


def _get_live_records(rows: DataFrame, version: _Version) -> DataFrame:
    """Drop superseded and deleted records, and select the declared columns."""
    if version.key:
        rows = _get_latest_records(rows, version) if len(version.folders) > 1 else rows
        rows = rows.where(~col("_deleted").eqNullSafe(True))
    return rows.select(*version.columns.names)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def store(rows: DataFrame, path: str, batch: Batch | None = None) -> DataFrame:
    """Create or replace the table at ``path`` with ``rows`` and return the resulting snapshot."""
    table = StoredTable.create(rows.sparkSession, path, rows.schema, deferred=True)
    table.replace(rows, batch)
    return table.read()
