"""Read the shop's feeds from a directory with one ``<name>.parquet`` per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.validation import DEFAULT_POLICY, Policy, validate
from footfall.sources import files
from footfall.sources.tables import read_table


@dataclass(frozen=True)
class FeedReader:
    """Reader for the feeds in ``folder``. The README lists their names and columns."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the URI of the feed ``name``."""
        return files.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the feed ``name`` as a DataFrame."""
        return read_table(self.spark, self.location(name))

    def sessions(self) -> DataFrame:
        """Read the raw sessions feed, which has the bronze table schema."""
        return self.read("raw_sessions")

    def silver(self, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Read the raw sessions and validate them against ``policy``."""
        return validate(self.sessions(), policy)
