"""Visits that are reported again, corrected or withdrawn, and differences between states of a table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.latest import latest_per_key, latest_per_rare_key
from footfall.operators.ordered import first_after, scan_groups, sum_before
from footfall.schemas import EXPORT_COLUMNS, VISIT_KEY

UPSERT = "upsert"
DELETE = "delete"
CHANGE_ORDER = ("changed_at", "change_id")


def names_a_visit() -> Column:
    """Whether a row has both ids, without which it cannot be matched with any other."""
    return F.col("fullvisitorid").isNotNull() & F.col("visitid").isNotNull()


def is_usable_change() -> Column:
    """Whether a correction names a visit and is exactly an upsert or a delete; never null."""
    return names_a_visit() & F.col("change_type").isin(UPSERT, DELETE).eqNullSafe(True)


def rejected_changes(corrections: DataFrame) -> DataFrame:
    """The corrections that cannot be applied, with the ``reject_reason``."""
    reason = F.when(names_a_visit(), "unknown_change_type").otherwise("missing_id")
    return corrections.filter(~is_usable_change()).withColumn("reject_reason", reason)


def last_changes(corrections: DataFrame) -> DataFrame:
    """The usable correction that was made last for each visit."""
    return latest_per_key(
        corrections.filter(is_usable_change()), VISIT_KEY, CHANGE_ORDER
    )


def latest_reports(sessions: DataFrame) -> DataFrame:
    """The last received report of each visit, and in ``copies`` the number of rows that it stands for.

    A report without both ids is only merged with exact repeats of itself.
    """
    keyed = sessions.withColumn(
        "_unmatched", F.when(~names_a_visit(), F.col("record_id"))
    )
    kept = latest_per_rare_key(
        keyed,
        [*VISIT_KEY, "_unmatched"],
        ["received_at", "record_id"],
        _copies=F.count("*"),
    )
    return kept.drop("_unmatched", "copies").withColumnRenamed("_copies", "copies")


def current_visits(
    sessions: DataFrame, corrections: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """``columns`` of each visit that still stands: from its last correction if it has one, else its last report.

    This takes them straight from the two feeds, in one aggregation and without a join.
    """

    def statements(
        table: DataFrame, time: str, event_id: str, overrides: bool, stands: Column
    ) -> DataFrame:
        rank = F.struct(
            F.lit(overrides).alias("overrides"),
            F.col(time).alias("time"),
            F.col(event_id).alias("id"),
        )
        unmatched = F.when(~names_a_visit(), F.col(event_id))
        return table.select(
            *columns,
            unmatched.alias("_unmatched"),
            rank.alias("_rank"),
            stands.alias("_stands"),
        )

    reports = statements(sessions, "received_at", "record_id", False, F.lit(True))
    changes = statements(
        corrections.filter(is_usable_change()),
        *CHANGE_ORDER,
        True,
        F.col("change_type") == UPSERT,
    )
    last = latest_per_rare_key(
        reports.unionByName(changes), [*VISIT_KEY, "_unmatched"], ["_rank"]
    )
    return last.filter("_stands").select(*columns)


def version_history(
    sessions: DataFrame, corrections: DataFrame, content: Sequence[str] = ("totals",)
) -> DataFrame:
    """Every version of every visit with its ``content`` columns and the period in which it was current.

    Each report and each upsert opens a version. It lasts until the visit's next event, which may be a delete.
    At equal times reports come before corrections.
    """

    def events(
        table: DataFrame, time: str, event_id: str, is_correction: bool, opens: Column
    ) -> DataFrame:
        return table.select(
            *VISIT_KEY,
            F.col(time).alias("valid_from"),
            F.lit(is_correction).alias("is_correction"),
            F.col(event_id).alias("event_id"),
            opens.alias("opens"),
            *content,
        )

    reports = events(
        sessions.filter(names_a_visit()), "received_at", "record_id", False, F.lit(True)
    )
    changes = events(
        corrections.filter(is_usable_change()),
        *CHANGE_ORDER,
        True,
        F.col("change_type") == UPSERT,
    )
    timeline = scan_groups(
        reports.unionByName(changes).distinct(),
        VISIT_KEY,
        ["valid_from", "is_correction", "event_id"],
        earlier_versions=sum_before(F.col("opens").cast("int")),
        valid_to=first_after(F.col("valid_from")),
    )
    return timeline.filter("opens").select(
        *VISIT_KEY,
        (F.col("earlier_versions") + 1).alias("version"),
        F.when(~F.col("is_correction"), F.col("event_id")).alias("record_id"),
        F.when(F.col("is_correction"), F.col("event_id")).alias("change_id"),
        *content,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def versions_at(history: DataFrame, moment: datetime) -> DataFrame:
    """From a table of ``version_history``, the version of each visit that was current at ``moment``, in UTC."""
    at = F.lit(moment.isoformat()).cast("timestamp_ntz")
    return history.filter(
        (F.col("valid_from") <= at) & (F.col("is_current") | (at < F.col("valid_to")))
    )


def table_diff(
    old: DataFrame, new: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """The keys that were inserted, updated or deleted between two states of a table with a unique, non-null key.

    ``columns`` maps each compared column to the name that it gets after ``old_`` and ``new_``. Null equals null.
    """
    before, after = F.col("old"), F.col("new")
    paired = old.select(key, F.struct(*columns).alias("old")).join(
        new.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    return paired.filter(~before.eqNullSafe(after)).select(
        key,
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        *(
            F.col(side)[column].alias(f"{side}_{name}")
            for column, name in columns.items()
            for side in ("old", "new")
        ),
    )
