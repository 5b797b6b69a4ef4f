"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.ragged import run_offsets
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.files import Folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use tens of bytes of memory per byte of text in a batch.
BATCH_BYTES = 4 << 20

# Spark's default batches can be 16 times as large, and each has several copies in off-heap memory.
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = __name__.partition(".")[0]
_contexts_with_package: WeakSet = WeakSet()


def with_text_measures(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes per batch of texts. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> Iterator[Columns]:
        batches = split_text_batches(iter([pa.record_batch({"text": texts})]))
        return (func(batch["text"]) for batch in batches)

    return with_measures(docs, ["text"], apply_in_chunks, schema)


def with_measures(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` yields, in chunks, for each batch of ``input_cols``."""
    prepare_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def measures(*columns: pa.Array) -> pa.Array:
        batches = [pa.record_batch(chunk, arrow_schema) for chunk in func(*columns)]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it is evaluated once, however its columns are used or filtered.
    return df.drop(*arrow_schema.names).select(
        "*", inline(array(measures(*input_cols)))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_sorted_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches sorted by the integer column ``key``.

    A key is never split across batches, so small groups share one call, and the caller must bound
    the size of large ones. Setting ``num_partitions`` stops Spark from coalescing small partitions.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[0][key][0].as_py() != keys[0]
            ):
                yield from func(
                    pa.concat_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from func(pa.concat_batches(buffered))

    partitioned_df = (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key), process_partition, schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that all texts but the last fit in ``max_bytes``. Null texts become empty."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for start, end in split_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield batch[start:end]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges of similar size, each within ``limit`` excluding its last item."""
    starts = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    total = int(starts[-1]) + 1
    return pairwise(run_offsets(starts[:-1] * -(-total // limit) // total).tolist())


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        # Leave headroom, because Spark includes the row that exceeds the limit in the batch.
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, BATCH_BYTES - BATCH_BYTES // 32)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through shared storage, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for name, module in _iter_modules(resources.files(_PACKAGE), _PACKAGE):
            zip_file.writestr(name, module.read_bytes())
    folder = Folder(spark, resolve_output_dir(spark))
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.publish(name, archive.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
    _contexts_with_package.add(context)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
