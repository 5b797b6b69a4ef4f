"""Shuffle many small records as a few compressed blocks, which is much cheaper than one row each.

Each batch is split into at most ``fanout`` blocks, regardless of the bucket count. With more
buckets than that, each block covers a range of buckets that later shuffle stages subdivide. Records
can be combined between stages, so even a key present in every batch arrives only about ``fanout``
times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from zstandard import ZstdCompressor, ZstdDecompressor

from tallyhouse.llm.ragged import run_offsets
from tallyhouse.llm.tasks import Columns, map_sorted_batches
from tallyhouse.llm.words import mix64

# Fixed-width records use NumPy structured arrays; variable-width records use Arrow batches.
Records = Mapping[str, np.ndarray | pa.RecordBatch]


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array as long as the first field. Omitted fields are zero-filled."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


@dataclass(frozen=True)
class Buckets:
    """Partitions records of the named ``layouts`` into ``count`` buckets.

    The partition key is each record's first field, which must be 64 bits wide. The key is hashed
    unless ``addressed`` is set, in which case it is used directly as the bucket ID.
    """

    layouts: Mapping[str, np.dtype | pa.Schema]
    count: int
    fanout: int
    addressed: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema of the packed blocks."""
        return ", ".join(["bucket long", *(f"{name} binary" for name in self.layouts)])

    @property
    def shuffles(self) -> int:
        """The number of shuffle stages each record goes through in ``deliver``."""
        return len(self._widths)

    def pack(self, record_sets: Records) -> Columns:
        """Pack one batch of records into compressed blocks."""
        return self._pack(record_sets, self._widths[0])

    def deliver(
        self,
        blocks_df: DataFrame,
        process_bucket: Callable[[Records], Columns],
        schema: str,
        combine: Callable[
            [Records, int], Records
        ] = lambda record_sets, num_splits: record_sets,
    ) -> DataFrame:
        """Shuffle records to their buckets and apply ``process_bucket`` to one bucket at a time.

        Between shuffle stages, ``combine`` receives one split of the records and the number of
        splits that their keys are spread across.
        """

        def combine_and_repack(
            width: int, next_width: int, record_sets: Records
        ) -> Columns:
            return self._pack(combine(record_sets, width), next_width)

        for width, next_width in pairwise(self._widths):
            salt = pmod(xxhash64(*self.layouts), lit(width))
            salted_df = blocks_df.withColumn("bucket", col("bucket") * width + salt)
            blocks_df = self._each_bucket(
                salted_df, partial(combine_and_repack, width, next_width), self.schema
            )
        return self._each_bucket(blocks_df, process_bucket, schema)

    @property
    def _widths(self) -> list[int]:
        """The number of buckets covered by one block at each shuffle stage.

        The first stages use the full fanout so that records from many batches are combined early.
        """
        widths = [ceil(self.count / self.fanout)]
        while widths[-1] > 1:
            widths.append(ceil(widths[-1] / self.fanout))
        return widths

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return keys if self.addressed else mix64(keys) % self.count

    def _pack(self, record_sets: Records, width: int) -> Columns:
        keys = {
            name: np.asarray(rows[self.layouts[name].names[0]])
            for name, rows in record_sets.items()
        }
        targets = {
            name: self._bucket_of(keys[name].view("u8")) // width
            for name in record_sets
        }
        unique_targets = np.unique(np.concatenate(list(targets.values())))
        packed = {"bucket": unique_targets.view(np.int64)}
        compress = ZstdCompressor(level=1).compress
        for name, target in targets.items():
            order = np.argsort(
                target.astype(np.min_scalar_type(self.count)), kind="stable"
            )
            offsets = np.append(
                np.searchsorted(target[order], unique_targets), len(order)
            )
            sorted_rows = record_sets[name].take(order)
            blocks = (
                sorted_rows[start:end] for start, end in pairwise(offsets.tolist())
            )
            packed[name] = [
                compress(_serialize(block)) if len(block) else None for block in blocks
            ]
        return packed

    def _each_bucket(
        self,
        blocks_df: DataFrame,
        process_bucket: Callable[[Records], Columns],
        schema: str,
    ) -> DataFrame:
        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start, end in pairwise(
                run_offsets(batch["bucket"].to_numpy()).tolist()
            ):
                bucket, layouts = batch[start:end], self.layouts.items()
                yield process_bucket(
                    {
                        name: _deserialize(bucket[name], layout)
                        for name, layout in layouts
                    }
                )

        return map_sorted_batches(blocks_df, "bucket", process_batch, schema)


def _serialize(rows: np.ndarray | pa.RecordBatch) -> bytes | pa.Buffer:
    return rows.tobytes() if isinstance(rows, np.ndarray) else rows.serialize()


def _deserialize(
    blocks: pa.Array, layout: np.dtype | pa.Schema
) -> np.ndarray | pa.RecordBatch:
    buffers = map(ZstdDecompressor().decompress, blocks.drop_null().to_pylist())
    if isinstance(layout, np.dtype):
        return np.frombuffer(b"".join(buffers), layout)
    batches = [pa.ipc.read_record_batch(buffer, layout) for buffer in buffers]
    return pa.concat_batches(batches or [pa.RecordBatch.from_pylist([], layout)])
