"""Load audits: per-file row counts, daily validation results and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.csv_text import is_blank, parse_line, split_raw_fields
from footfall.functions.measures import sum_columns
from footfall.functions.scalars import day_of
from footfall.operators.validation import (
    DEFAULT_POLICY,
    QUALITY_LABELS,
    Policy,
    clean_sessions,
    label_count_aggs,
    validate,
)
from footfall.schemas import EXPORT_COLUMNS
from footfall.sources import files
from footfall.sources.exports import (
    export_name,
    decode_stored_name,
    scan_text,
    warn_about_hidden_files,
)
from footfall.sources.tables import create_small_dataframe


def audit_files(
    spark: SparkSession, raw_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the row count, header column count and row counts by quality label for each raw export file.

    The directory is scanned once. Headers are validated like any other line and then subtracted from the counts,
    which avoids shuffling the lines to find the first one in each file. Hidden files, which Spark skips by name,
    have null counts.
    """
    lines_df = scan_text(spark, raw_path).filter(~is_blank(F.col("line_text")))
    parsed_df = lines_df.withColumn(
        "fields", parse_line(F.col("line_text"), EXPORT_COLUMNS)
    ).select("*", "fields.*")
    header = F.min(
        F.struct("block_start", "line_id", "row_quality", "line_text")
    ).alias("header")
    column_count = F.size(split_raw_fields(F.min_by("header.line_text", "file_uri")))
    count_cols = {f"{label.lower()}_rows": label for label in QUALITY_LABELS}
    file_stats_df = (
        validate(parsed_df, policy)
        .groupBy("file_uri")
        .agg(header, *label_count_aggs())
        .withColumns(
            {
                c: F.col(c) - (F.col("header.row_quality") == label).cast("int")
                for c, label in count_cols.items()
            }
        )
        .groupBy(export_name(spark, raw_path, F.col("file_uri")).alias("file_name"))
        .agg(column_count.alias("column_count"), *sum_columns(*count_cols))
    )
    # Empty files produce no rows in the scan, so they only appear in the directory listing.
    listing_df = create_small_dataframe(
        spark,
        [(name,) for name in files.list_data_names(spark, raw_path)],
        "file_name string",
    )
    hidden_df = create_small_dataframe(
        spark,
        [(name,) for name in warn_about_hidden_files(spark, raw_path)],
        "file_name string",
    )
    return (
        listing_df.select(decode_stored_name(F.col("file_name")).alias("file_name"))
        .join(file_stats_df, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            sum(F.col(name) for name in count_cols).alias("row_count"),
            "column_count",
            *count_cols,
        )
        .unionByName(hidden_df, allowMissingColumns=True)
    )


def rule_outcomes(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count the rows that passed, failed or could not be evaluated, per load date and validation rule.

    ``sole_failures`` counts rows that failed only this rule, i.e. the rows that fixing this violation would recover.
    """
    rules = policy.rules
    # Flag combinations have low cardinality, so pre-aggregate to avoid unpivoting every session row.
    flag_counts_df = silver.groupBy(
        day_of("received_at").alias("load_date"), *(rule.flag for rule in rules)
    ).count()
    violation_count = sum(
        F.col(rule.flag).eqNullSafe(False).cast("int") for rule in rules
    )
    outcomes = [
        F.struct(
            F.lit(r.name).alias("rule_name"),
            F.lit(r.severity).alias("severity"),
            F.col(r.flag).alias("passed"),
        )
        for r in rules
    ]
    conditions = {
        "passed_rows": F.col("passed"),
        "failed_rows": ~F.col("passed"),
        "unknown_rows": F.col("passed").isNull(),
        "sole_failures": ~F.col("passed") & (F.col("broken_rules") == 1),
    }
    return (
        flag_counts_df.select(
            "load_date",
            "count",
            violation_count.alias("broken_rules"),
            F.inline(F.array(*outcomes)),
        )
        .groupBy("load_date", "rule_name", "severity")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            F.sum("count").alias("all_rows"),
        )
        .withColumn("failure_rate", F.col("failed_rows") / F.col("all_rows"))
        .drop("all_rows")
    )


def arrival_completeness(silver: DataFrame) -> DataFrame:
    """Compute cumulative completeness per visit date by arrival lag in days, showing when its KPIs stabilize."""
    lag_counts_df = (
        clean_sessions(silver)
        .groupBy(
            F.col("date").alias("visit_date"),
            F.datediff(day_of("received_at"), "date").alias("lag_days"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    date_window = Window.partitionBy("visit_date")
    return lag_counts_df.withColumn(
        "rows_so_far", F.sum("row_count").over(date_window.orderBy("lag_days"))
    ).withColumn(
        "complete_share", F.col("rows_so_far") / F.sum("row_count").over(date_window)
    )
