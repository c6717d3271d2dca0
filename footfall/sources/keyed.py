"""Versioned tables with incremental writes: keyed tables for upserts, and append-only ledgers for additive rows."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators.latest import get_latest_per_key
from footfall.sources.tables import read_table
from footfall.sources.versions import Version, VersionedTable

# Tombstone column: true marks the row's key as deleted.
DELETED = "is_deleted"

# Internal job state, stored alongside the published columns.
STATE = "job_state"

# A retried step builds on the previous version. The other retained versions give active readers time to finish.
KEPT_VERSIONS = 10

_WRITE_VERSION_COLUMN = "written_in_version"
_COMPACTION_INTERVAL = 8


class KeyedTable:
    """A versioned merge-on-read table with one current row per key. Upserts write only the changed rows.

    Reads return the latest row for each key; null is a valid key. Latest means last written, unless ``newest_by``
    specifies ordering columns. Once the table has ``max_folders`` folders, the next upsert compacts them into a
    single folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_folders: int = 16,
    ):
        self.history = VersionedTable(spark, location)
        self.keys = list(keys)
        self._newest_by = list(newest_by)
        self._max_folders = max_folders

    def read(
        self, version: Version | int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each non-deleted key in ``version``, which defaults to the current version.

        ``among`` holds a subset of the key columns, and filters the keys before any other processing.
        """
        version = self.history.resolve(version)

        def read_folders(folders: list[str]) -> DataFrame:
            df = self.history.read(replace(version, folders=folders))
            return df if among is None else filter_by_keys(df, among, among.columns)

        base = version.folders[:1]
        deltas = version.folders[1:]
        if not deltas:
            df = read_folders(base)
        elif self._newest_by:
            df = self._newest(read_folders(version.folders))
        else:
            # The base folder holds most rows and is already unique by key, so an anti join on updated keys is enough.
            unchanged_df = filter_by_keys(
                read_folders(base), read_folders(deltas), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(
                self._newest(read_folders(deltas))
                if deltas[1:]
                else read_folders(deltas)
            )
        return (df.filter(~F.col(DELETED)) if DELETED in df.columns else df).drop(
            DELETED, _WRITE_VERSION_COLUMN
        )

    def written_in(self, version: Version) -> DataFrame:
        """Return the rows upserted in ``version``, including tombstones."""
        df = self.history.read(replace(version, folders=version.folders[-1:]))
        return df.filter(F.col(_WRITE_VERSION_COLUMN) == version.number).drop(
            _WRITE_VERSION_COLUMN
        )

    def upsert(
        self, df: DataFrame, number: int | None = None, loads: Sequence[int] = ()
    ) -> Version:
        """Upsert ``df``, which must be unique by key, as version ``number`` (the next version by default).

        Reusing the latest number reapplies the upsert on top of the preceding version, so retries are idempotent.
        """
        number = self.history.next_number() if number is None else number
        base = self.history.as_of(number - 1)
        key_metadata = {"keys": self.keys, "newest_by": self._newest_by}
        df = df.select(
            "*",
            F.lit(number)
            .cast("bigint")
            .alias(_WRITE_VERSION_COLUMN, metadata=key_metadata),
        )
        if base is None or len(base.folders) < self._max_folders:
            return self.history.write(df, number, on_top_of=base, loads=loads)
        compacted_df = self._newest(self.history.read(base).unionByName(df))
        return self.history.write(
            compacted_df, number, on_top_of=replace(base, folders=[]), loads=loads
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, self.keys, [*self._newest_by, _WRITE_VERSION_COLUMN]
        )


class LedgerEntries(NamedTuple):
    """The ``new`` entries a step appended to a ledger, and the ``earlier`` entries with the same ``shelf`` values."""

    new: DataFrame
    earlier: DataFrame


class Ledger:
    """An append-only table, written in numbered steps and queried by its integer clustering column ``shelf``.

    Files are sorted by ``shelf``, so a step that touches few values skips most of the history. Each value is a day or
    a hash bucket; cardinality must not exceed the thousands. Every eight folders in a size tier are compacted with
    ``fold``, which keeps the folder count low and write amplification logarithmic.
    """

    def __init__(
        self, spark: SparkSession, location: str, fold: Callable[[DataFrame], DataFrame]
    ):
        self.history = VersionedTable(spark, location)
        self._fold = fold

    def add(self, entries_df: DataFrame, step: int) -> LedgerEntries:
        """Append the entries for ``step``, replacing any from a previous attempt at the same step."""
        table = self.history
        base = self.history.as_of(step - 1)
        num_to_compact = 1
        while (
            base
            and step
            % _COMPACTION_INTERVAL ** (num_to_compact // (_COMPACTION_INTERVAL - 1) + 1)
            == 0
        ):
            num_to_compact += _COMPACTION_INTERVAL - 1
        if num_to_compact > 1:
            compacted_df = self._fold(
                table.read(replace(base, folders=base.folders[-num_to_compact:]))
            )
            remaining_base = replace(base, folders=base.folders[:-num_to_compact])
            base = table.write(
                compacted_df.sortWithinPartitions("shelf"),
                step,
                on_top_of=remaining_base,
            )

        observation = Observation()
        sorted_df = entries_df.sortWithinPartitions("shelf").observe(
            observation, F.collect_set("shelf").alias("shelves")
        )
        version = table.write(sorted_df, step, on_top_of=base)
        table.expire(KEPT_VERSIONS)
        new_df = table.read(replace(version, folders=version.folders[-1:]))
        buckets = observation.get.get("shelves")
        if not (base and buckets):
            return LedgerEntries(new_df, new_df.limit(0))
        return LedgerEntries(
            new_df,
            table.read(base).filter(f"shelf IN ({', '.join(map(str, buckets))})"),
        )


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``other_df`` on ``keys``."""
    keys_df = other_df.select(*(F.col(key).alias(f"_wanted_{key}") for key in keys))
    return df.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys], how
    )


def read_stored(
    spark: SparkSession, location: str, as_of: int | None = None
) -> DataFrame:
    """Read a plain, versioned or keyed table, either in its current state or ``as_of`` a version number.

    Raises ``LookupError`` if there is no version at or below that number. Time travel does not modify the table.
    """
    table = VersionedTable(spark, location)
    if as_of is None and table.latest() is None:
        return read_table(spark, location)
    df = table.read(version := table.resolve(as_of))
    if _WRITE_VERSION_COLUMN in df.columns:
        df = KeyedTable(
            spark, location, **df.schema[_WRITE_VERSION_COLUMN].metadata
        ).read(version)
    return df.drop(STATE)
