"""Filter sessions by arrival time to reconstruct the data as of an earlier point in time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_received_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows received before the start of the ``cutoff`` date."""
    return split_by_arrival(df, [cutoff])[0]


def split_by_arrival(
    df: DataFrame, cutoffs: Sequence[date], time_column: str = "received_at"
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches at the start of each date in ``cutoffs``. Together they cover every row."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col(time_column) < F.lit(cutoff).cast("timestamp_ntz")
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
