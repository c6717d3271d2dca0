"""Validate bronze sessions and write the results to silver."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.scalars import day_of
from footfall.operators.validation import (
    CLEAN,
    DEFAULT_POLICY,
    LENIENT_POLICY,
    Policy,
    has_label,
    label_count_aggs,
    concat_rule_names,
    validate,
)
from footfall.plans.lake import JobReport, run_concurrently
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableAudit, read_table, log_read_audit, write_table

SILVER_PARTITIONS = ("row_quality",)
MAX_FAIL_SHARE = Fraction(1, 5)


def refine(
    spark: SparkSession, bronze: str, silver: str, policy: Policy = DEFAULT_POLICY
) -> JobReport:
    """Overwrite silver with the validated bronze table, in a single pass and without a shuffle."""
    bronze_df = read_table(spark, bronze)
    write_audit = write_silver(validate(bronze_df, policy), silver)
    return JobReport(
        log_read_audit(bronze, write_audit.rows, len(bronze_df.columns)), (write_audit,)
    )


def write_silver(validated_df: DataFrame, silver: str) -> TableAudit:
    """Write validated rows partitioned by quality label, so reads of CLEAN rows can prune the other partitions."""
    return write_table(validated_df, silver, partition_by=SILVER_PARTITIONS)


def get_suspect_sessions(
    silver: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return WARN and FAIL rows with their ``broken_rules`` and the ``unknown_rules`` that could not be evaluated."""
    return silver.filter(~has_label(CLEAN)).withColumns(
        {
            "broken_rules": concat_rule_names(policy.rules, False),
            "unknown_rules": concat_rule_names(policy.rules, None),
        }
    )


def quarantine_sessions(
    silver: DataFrame,
    clean_path: str,
    quarantine_path: str,
    policy: Policy = DEFAULT_POLICY,
) -> list[TableAudit]:
    """Write CLEAN rows to one table and suspect rows to a quarantine table for manual repair."""
    suspect_df = get_suspect_sessions(silver, policy)
    return run_concurrently(
        silver.sparkSession,
        [
            lambda: write_table(silver.filter(has_label(CLEAN)), clean_path),
            lambda: write_table(suspect_df, quarantine_path),
        ],
    )


def recover_quarantined(
    quarantined_df: DataFrame, policy: Policy = LENIENT_POLICY
) -> DataFrame:
    """Return the quarantined rows that are CLEAN under ``policy``, as silver rows with their ``former_quality``.

    The quarantine table retains raw values, so rows can be reprocessed after a parser fix without rereading bronze.
    """
    revalidated_df = validate(
        quarantined_df.withColumnRenamed("row_quality", "former_quality"), policy
    )
    return revalidated_df.filter(has_label(CLEAN))


def apply_quality_gate(
    validated_df: DataFrame,
    silver: str,
    held_path: str,
    max_fail_share: Fraction = MAX_FAIL_SHARE,
) -> DataFrame:
    """Write each daily load in full to silver, or to ``held_path`` if its failure rate exceeds ``max_fail_share``.

    A spike in failures suggests a broken exporter, so the load's passing rows are also suspect. Returns the label
    counts, ``fail_share`` and ``held`` flag for each ``load_date``.
    """
    gate_results_df = materialize(
        validated_df.groupBy(day_of("received_at").alias("load_date"))
        .agg(F.count("*").alias("row_count"), *label_count_aggs())
        .withColumns(
            {"fail_share": fail_share(), "held": fail_share_exceeds(max_fail_share)}
        )
    )
    # Safe to collect to the driver: there is at most one row per day.
    held_days = [
        day
        for (day,) in gate_results_df.filter("held")
        .select(F.unix_date("load_date"))
        .collect()
    ]
    is_held = F.unix_date(day_of("received_at")).isin(held_days).eqNullSafe(True)
    run_concurrently(
        validated_df.sparkSession,
        [
            lambda: write_silver(validated_df.filter(~is_held), silver),
            lambda: write_silver(validated_df.filter(is_held), held_path),
        ],
    )
    return gate_results_df


def fail_share() -> Column:
    """Return the failure rate, ``fail_rows`` divided by ``row_count``."""
    return F.col("fail_rows") / F.col("row_count")


def fail_share_exceeds(threshold: Fraction) -> Column:
    """Check whether the failure rate exceeds ``threshold``. Integer comparison lets a group exactly at the limit pass."""
    return (
        F.col("fail_rows") * threshold.denominator
        > F.col("row_count") * threshold.numerator
    )
