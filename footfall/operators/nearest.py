"""As-of join: match each row to the nearest event in time without a many-to-many join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import first_after, last_before, scan_groups


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before its timestamp.

    With ``forward``, match the earliest event at or after the row instead. Null keys and events beyond
    ``tolerance`` never match. ``row_order`` and ``event_order`` each name a timestamp column and a unique
    tie-breaker. Both tables are unioned into one timeline per key, so the cost is a sort, not a Cartesian product.
    """
    event_columns = [name for name in events.columns if name != key]

    def with_sort_keys(
        df: DataFrame, order: tuple[str, str], last_on_tie: bool
    ) -> DataFrame:
        return df.withColumns(
            {
                "_time": F.col(order[0]),
                "_side": F.lit(last_on_tie),
                "_id": F.col(order[1]),
            }
        )

    timeline_events = with_sort_keys(
        events.filter(F.col(key).isNotNull()), event_order, forward
    ).select(key, "_time", "_side", "_id", F.struct(*event_columns).alias("_event"))
    timeline = with_sort_keys(rows, row_order, not forward).unionByName(
        timeline_events, allowMissingColumns=True
    )
    scan_fn = first_after if forward else last_before
    scanned = scan_groups(
        timeline, [key], ["_time", "_side", "_id"], _nearest=scan_fn(F.col("_event"))
    )

    within_tolerance = F.abs(
        F.col("_nearest")[event_order[0]] - F.col("_time")
    ) <= F.lit(tolerance)
    return scanned.filter(F.col("_event").isNull()).select(
        *rows.columns,
        *(
            F.when(within_tolerance, F.col("_nearest")[name]).alias(name)
            for name in event_columns
        )
    )
