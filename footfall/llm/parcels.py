"""Shuffle very many small integer records as compressed arrays.

An operator that sends a record per word would spend most of its time and disk on Spark's cost per row. Here a task
packs all records that go to one shard into a single row, a parcel, and Spark shuffles those. A table of records
is a two-dimensional ``int64`` array with one row per column.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import is_run_start, sum_last_column

SHUFFLE_BLOCK_SCHEMA = "shard bigint, records binary"

# The records that a task holds unpacked at a time, and the size that shards aim for.
SHARD_RECORDS = 1 << 19

# A task sends to at most this many addresses, so parcels stay large. More shards than that take further shuffles.
FAN_OUT = 1024

ShardedRecords = tuple[np.ndarray, np.ndarray]


def pack(table: np.ndarray) -> bytes:
    """A table as bytes. Columns lose their minimum, ascending ones keep differences, and unused bytes go."""
    least = table.min(axis=1) if table.size else np.zeros(len(table), np.int64)
    ascending = (table[:, 1:] >= table[:, :-1]).all(axis=1)
    values = np.subtract(table, least[:, None], order="C")
    values[ascending, 1:] -= values[ascending, :-1]
    used = np.bitwise_or.reduce(values, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = values.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)[used]

    writer = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        np.append(table.shape, least).tobytes(),
        np.column_stack([ascending, used]).tobytes(),
    ]
    for plane in planes:
        parts += [
            writer.compress(plane.tobytes()),
            writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, writer.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """The table that ``pack`` was given."""
    columns, records = np.frombuffer(packed, np.int64, 2).tolist()
    least = np.frombuffer(packed, np.int64, columns, 16)
    flags = np.frombuffer(packed, bool, 9 * columns, 16 + 8 * columns).reshape(
        columns, 9
    )
    ascending, used = flags[:, 0], flags[:, 1:]
    planes = np.frombuffer(
        zstandard.decompress(packed[16 + 17 * columns :]), np.uint8
    ).reshape(used.sum(), records)

    table = np.zeros((columns, records), np.int64)
    table.view(np.uint8).reshape(columns, records, 8).transpose(0, 2, 1)[used] = planes
    table[ascending] = table[ascending].cumsum(axis=1)
    table += least[:, None]
    return table


def as_table(*columns: np.ndarray) -> np.ndarray:
    """Integer or boolean ``columns`` as a table. Unsigned hashes keep their bits."""
    return np.stack(columns, dtype=np.int64, casting="unsafe")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of ``batches``, for tables whose rows are few and large."""
    return (row for batch in batches for row in batch.to_pylist())


def map_groups(
    rows: DataFrame,
    key: str,
    task: Callable[[Iterator[tuple[int, Iterator[dict]]]], Iterable[pa.RecordBatch]],
    schema: str,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``task`` over pairs of a key and its rows. The rows stream past, so a group need not fit in memory."""

    def over_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(groupby(iter_rows(batches), itemgetter(key)))

    over_groups.__name__ = task.__name__
    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(over_groups, schema)
    )


@dataclass(frozen=True)
class Shard:
    """What meets at one address: the stored rows that live there, and the parcels, which can be read once."""

    number: int
    residents: list[dict]
    parcels: Iterator[bytes]
    columns: int

    def chunks(self) -> Iterator[np.ndarray]:
        """The records in tables of bounded size."""
        return _coalesce_tables(map(unpack, self.parcels))

    def table(self) -> np.ndarray:
        """All records at once. Senders must have thinned out frequent keys."""
        return np.hstack(
            [np.empty((self.columns, 0), np.int64), *map(unpack, self.parcels)]
        )

    def summed(self) -> np.ndarray:
        """One record per distinct combination of the other columns, with the last column summed."""
        sums = np.empty((self.columns, 0), np.int64)
        for chunk in self.chunks():
            sums = sum_last_column(np.hstack([sums, chunk]) if sums.size else chunk)
        return sums


@dataclass(frozen=True)
class Exchange:
    """A shuffle of records with ``columns`` columns to ``shards`` addresses."""

    shards: int
    columns: int

    def send(self, addressed: Iterable[ShardedRecords]) -> Iterator[pa.RecordBatch]:
        """Inside a task: rows of ``PARCELS`` from pairs of each record's address, modulo the shards, and a table."""
        labelled = (
            as_table(address % self.shards, *table) for address, table in addressed
        )
        return _pack_shuffle_blocks(labelled, self._strides()[0])

    def receive(
        self,
        parcels: DataFrame,
        task: Callable[[Iterator[Shard]], Iterable[pa.RecordBatch]],
        schema: str,
        residents: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``task`` over the shards that ``parcels`` go to, or that the column ``shard`` of ``residents`` names."""
        for stride in self._strides()[1:]:
            parcels = _reshuffle_blocks(parcels, stride)
        rows = parcels.withColumn("sent", F.lit(True))
        if residents is not None:
            rows = rows.unionByName(
                residents.withColumn("sent", F.lit(False)), allowMissingColumns=True
            )

        def over_shards(
            groups: Iterator[tuple[int, Iterator[dict]]],
        ) -> Iterable[pa.RecordBatch]:
            return task(self._shard(number, members) for number, members in groups)

        over_shards.__name__ = task.__name__
        return map_groups(rows, "shard", over_shards, schema, order=("sent",))

    def _shard(self, number: int, rows: Iterator[dict]) -> Shard:
        residents = []
        for row in rows:
            if row["sent"]:
                return Shard(
                    number,
                    residents,
                    map(itemgetter("records"), chain([row], rows)),
                    self.columns,
                )
            residents.append(row)
        return Shard(number, residents, iter(()), self.columns)

    def _strides(self) -> list[int]:
        """How many shards share an address in each shuffle, down to 1."""
        strides = [1]
        while strides[0] * FAN_OUT < self.shards:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides


def choose_shard_count(spark: SparkSession, records: float) -> int:
    """How many shards keep every core busy and hold about ``records`` records in shards of bounded size."""
    return max(2 * spark.sparkContext.defaultParallelism, ceil(records / SHARD_RECORDS))


def bounded_slices(records: int) -> Iterator[slice]:
    """Cut ``records`` positions into as few slices of about equal size as keep each within ``SHARD_RECORDS``."""
    count = ceil(records / SHARD_RECORDS)
    return (
        slice(records * number // count, records * (number + 1) // count)
        for number in range(count)
    )


def _reshuffle_blocks(parcels: DataFrame, stride: int) -> DataFrame:
    def relay(groups: Iterator[tuple[int, Iterator[dict]]]) -> Iterator[pa.RecordBatch]:
        return _pack_shuffle_blocks(
            (unpack(row["records"]) for _, rows in groups for row in rows), stride
        )

    # An address stands for many shards, so its parcels are spread over as many groups.
    lane = F.xxhash64("shard", F.pmod(F.xxhash64("records"), F.lit(stride * FAN_OUT)))
    return map_groups(
        parcels.withColumn("lane", lane), "lane", relay, SHUFFLE_BLOCK_SCHEMA
    )


def _pack_shuffle_blocks(
    labelled: Iterable[np.ndarray], stride: int
) -> Iterator[pa.RecordBatch]:
    """Pack tables whose first column is the shard. That column travels along until the last shuffle."""

    def packed_by_address(table: np.ndarray) -> pa.RecordBatch:
        address = table[0] // stride
        order = np.argsort(
            address.astype(np.min_scalar_type(address.max())), kind="stable"
        )
        address, table = address[order], table if stride > 1 else table[1:]
        firsts = np.flatnonzero(is_run_start(address))
        packed = [
            pack(table.take(records, axis=1)) for records in np.split(order, firsts[1:])
        ]
        return pa.record_batch(
            {"shard": address[firsts], "records": pa.array(packed, pa.binary())}
        )

    # Unlike a loop, a map lets go of one table before it gathers the next.
    return map(packed_by_address, _coalesce_tables(labelled))


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Join small tables until another of the last one's size would take them past ``SHARD_RECORDS``."""
    waiting, records = [], 0

    def hand_over() -> np.ndarray:
        chunk = np.hstack(waiting) if waiting[1:] else waiting[0]
        waiting.clear()
        return chunk

    for table in tables:
        waiting.append(table)
        records += table.shape[1]
        if records + table.shape[1] > SHARD_RECORDS:
            records = 0
            yield hand_over()
    if records:
        yield hand_over()
