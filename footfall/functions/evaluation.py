"""Prevent Spark from evaluating an expensive expression, such as a parse, more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often or in which branches it is used."""
    return F.transform(F.array(value), body)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Predicate pushdown through a projection inlines the projected expression at every reference. Spark cannot do
    that with a generator's output, while filters on other columns are still pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))
