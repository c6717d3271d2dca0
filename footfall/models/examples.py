"""Condense training data before an iterative fit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize_with_metric

_EXAMPLES_PER_TASK = 50_000


def count_distinct_examples(
    rows: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Each distinct combination of ``columns`` with its ``count``, stored for the many passes of a fit.

    Weighted by their counts, these give the same model as all of ``rows``. Every pass is a job of its own, so
    they are not spread over more tasks than they fill.
    """
    counts = rows.groupBy(*columns).count()
    stored, size = materialize_with_metric(
        counts.sortWithinPartitions(*counts.columns), F.count("*")
    )
    return stored.coalesce(1 + size // _EXAMPLES_PER_TASK)
