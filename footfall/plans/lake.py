"""Storage locations of the lake's layers and helpers shared by the jobs that populate them."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.marts import GOLD_TABLES
from footfall.sources import files
from footfall.sources.keyed import read_stored
from footfall.sources.tables import TableAudit

T = TypeVar("T")


@dataclass(frozen=True)
class Lake:
    """The URIs of the bronze table, the silver table and the directory of gold tables."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with one subdirectory per layer under ``root``."""
        return cls(*(files.join(root, layer) for layer in ("bronze", "silver", "gold")))

    def tables(self) -> dict[str, str]:
        """Return the locations of all six tables, keyed by table name."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            **get_gold_locations(self.gold),
        }


@dataclass(frozen=True)
class JobReport:
    """Size metrics for a job's input and each of its outputs."""

    read: TableAudit
    written: tuple[TableAudit, ...]


def get_gold_locations(gold_dir: str) -> dict[str, str]:
    """Return the location of each gold table under ``gold_dir``, keyed by table name."""
    return {name: files.join(gold_dir, name) for name in GOLD_TABLES}


def read_tables(spark: SparkSession, locations: dict[str, str]) -> dict[str, DataFrame]:
    """Return a DataFrame for each versioned or unversioned table in ``locations``, keyed by table name."""
    return {name: read_stored(spark, location) for name, location in locations.items()}


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
