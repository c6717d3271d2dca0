"""Visitor event store that lets each batch read only the history close in time to its own events."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scalars import visitor_bucket
from footfall.sources.keyed import LedgerEntries, Ledger

_SLOT_DURATION = timedelta(hours=6)


class EventStore:
    """An event ledger keyed by ``fullvisitorid`` and ``slot``, the six-hour time bucket of ``time_col``.

    Late data can change results of any age, so events never expire. ``fold`` merges events during ledger
    compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time_col: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self._ledger = Ledger(spark, location, fold)
        self._time = time_col

    def add(
        self, events: DataFrame, batch_id: int, max_distance: timedelta
    ) -> LedgerEntries:
        """Store ``events`` and return them with the same visitors' prior events in slots within ``max_distance``."""
        seconds = F.timestamp_diff(
            "SECOND", F.lit("0001-01-01").cast("timestamp_ntz"), F.col(self._time)
        )
        bucket_cols = {
            "shelf": visitor_bucket("fullvisitorid"),
            "slot": F.floor(seconds / _SLOT_DURATION.total_seconds()),
        }
        new_events, prior_events = self._ledger.add(
            events.withColumns(bucket_cols), batch_id
        )
        slot_radius = math.ceil(max_distance / _SLOT_DURATION)
        slots = F.explode(
            F.sequence(F.col("slot") - slot_radius, F.col("slot") + slot_radius)
        ).alias("slot")
        nearby_events = prior_events.join(
            new_events.select("fullvisitorid", slots).distinct(),
            ["fullvisitorid", "slot"],
            "left_semi",
        )
        return LedgerEntries(
            new_events.drop(*bucket_cols), nearby_events.select(events.columns)
        )
