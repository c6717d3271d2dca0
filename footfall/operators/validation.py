"""Transform bronze sessions into silver: parse raw fields, apply data quality rules and label every row."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from footfall.functions.evaluation import let, with_column_once
from footfall.functions.json_text import parse_fields
from footfall.functions.scalars import (
    COMPACT_DATE,
    DASHED_DATE,
    EPOCH_SECONDS,
    day_of,
    parse_integer,
    parse_time,
)
from footfall.schemas import (
    COUNTER_KEYS,
    DEVICE_KEYS,
    REQUIRED_COLUMNS,
    build_uniform_schema,
)
from footfall.sources.tables import require_columns

CLEAN = "CLEAN"
WARN = "WARN"
FAIL = "FAIL"
QUALITY_LABELS = (CLEAN, WARN, FAIL)

MIN_VISITOR_ID_LENGTH = 6


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that valid rows satisfy, and the severity (``WARN`` or ``FAIL``) of violating it.

    ``condition`` is a Column or SQL expression over the bronze columns, ``device_parsed``, ``totals_parsed`` and
    ``visitstarttime_ts``. It evaluates to null when a required input is missing.
    """

    name: str
    severity: str
    condition: Column | str

    def __post_init__(self) -> None:
        if self.severity not in (WARN, FAIL):
            raise ValueError(
                f"rule {self.name!r} must have severity {WARN} or {FAIL}, not {self.severity!r}"
            )

    @property
    def flag(self) -> str:
        """The name of the silver column that holds the rule's result."""
        return f"is_valid_{self.name}"

    @property
    def outcome(self) -> Column:
        """The condition as a Column expression."""
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


@dataclass(frozen=True)
class Policy:
    """Options for parsing and validating sessions.

    ``strict`` treats a null rule result as a violation; by default it passes. ``lenient_numbers`` parses counters
    as 64-bit integers, quoted or not; by default they must be unquoted 32-bit integers. ``time_formats`` are tried
    in order when parsing the start time. ``extra_rules`` are checked after the standard rules.
    """

    strict: bool = False
    lenient_numbers: bool = False
    time_formats: Sequence[str] = (COMPACT_DATE,)
    extra_rules: Sequence[Rule] = ()

    @cached_property
    def rules(self) -> tuple[Rule, ...]:
        """The standard and extra rules, in flag column order."""
        rules = (*standard_rules(), *self.extra_rules)
        if len({rule.name.lower() for rule in rules}) < len(rules):
            raise ValueError(f"rule names must differ: {[rule.name for rule in rules]}")
        return rules

    @cached_property
    def label(self) -> Column:
        """The highest severity among violated rules, or ``CLEAN``, derived from the existing flag columns."""

        def has_violation(severity: str) -> Column:
            flags = [rule.flag for rule in self.rules if rule.severity == severity]
            return reduce(
                or_, [~F.coalesce(flag, F.lit(not self.strict)) for flag in flags]
            )

        return (
            F.when(has_violation(FAIL), FAIL)
            .when(has_violation(WARN), WARN)
            .otherwise(CLEAN)
        )

    @cached_property
    def parsers(self) -> dict[str, Column]:
        """The expression for each parsed silver column, in schema order."""
        return {
            "device_parsed": parse_fields(
                F.col("device"), build_uniform_schema(DEVICE_KEYS)
            ),
            "totals_parsed": (
                _parse_lenient_counters
                if self.lenient_numbers
                else _parse_unquoted_counters
            )(F.col("totals")),
            "visitstarttime_ts": parse_time(F.col("visitstarttime"), self.time_formats),
        }


DEFAULT_POLICY = Policy()
STRICT_POLICY = Policy(strict=True)
LENIENT_POLICY = Policy(
    lenient_numbers=True, time_formats=(COMPACT_DATE, DASHED_DATE, EPOCH_SECONDS)
)


def standard_rules() -> list[Rule]:
    """Return four FAIL rules for a visit's identifiers and timestamp, and two WARN rules for counter consistency."""
    totals = F.col("totals_parsed")
    return [
        Rule("fullvisitorid", FAIL, is_valid_visitor_id(F.col("fullvisitorid"))),
        Rule("visitid", FAIL, parse_integer(F.col("visitid")) > 0),
        Rule("visitnumber", FAIL, parse_integer(F.col("visitnumber"), "int") > 0),
        Rule("timestamp", FAIL, F.isnotnull("visitstarttime_ts")),
        Rule(
            "transactions",
            WARN,
            _implies(totals["transactions"] > 0, totals["transactionRevenue"] > 0),
        ),
        Rule(
            "bounces", WARN, _implies(totals["bounces"] == 1, totals["pageviews"] == 1)
        ),
    ]


def plausibility_rules() -> list[Rule]:
    """Return optional rules for future-dated visits, hit counts and device categories. Requires ``received_at``."""
    return [
        Rule("arrival", FAIL, day_of("visitstarttime_ts") <= day_of("received_at")),
        Rule(
            "hits",
            WARN,
            F.col("totals_parsed.hits") >= F.col("totals_parsed.pageviews"),
        ),
        Rule(
            "category",
            WARN,
            F.col("device_parsed.deviceCategory").isin("desktop", "mobile", "tablet"),
        ),
    ]


def is_valid_visitor_id(visitor_id: Column) -> Column:
    """Check that ``visitor_id`` meets the minimum length. The result is never null."""
    return F.coalesce(F.length(visitor_id), F.lit(0)) >= MIN_VISITOR_ID_LENGTH


def validate(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build silver by adding the parsed columns, one flag per rule and ``row_quality`` to every bronze row.

    Supports batch and streaming input, requires no shuffle, and never fails on malformed values.
    """
    flagged = parse_sessions(bronze, policy).withColumns(
        {rule.flag: rule.outcome for rule in policy.rules}
    )
    return flagged.withColumn("row_quality", policy.label)


def parse_sessions(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``device_parsed``, ``totals_parsed`` and ``visitstarttime_ts``. Unparseable values become null."""
    require_columns(bronze, REQUIRED_COLUMNS)
    parsers = policy.parsers
    parsed = with_column_once(
        bronze.withColumns(parsers), "totals_parsed", parsers["totals_parsed"]
    )
    # No standard rule uses the device, so add it last to parse it only for the rows and queries that need it.
    return parsed.withColumn("device_parsed", parsers["device_parsed"])


def concat_rule_names(rules: Sequence[Rule], outcome: bool | None) -> Column:
    """Return the comma-separated names of the rules whose flag equals ``outcome``."""
    return F.concat_ws(
        ",",
        *(F.when(F.col(rule.flag).eqNullSafe(outcome), rule.name) for rule in rules),
    )


def has_label(label: str) -> Column:
    """Check whether ``row_quality`` equals ``label``. Filtering stored silver on this enables partition pruning."""
    return F.col("row_quality") == label


def label_count_aggs(labels: Sequence[str] = QUALITY_LABELS) -> list[Column]:
    """Return aggregates that count rows by quality label, as ``clean_rows``, ``warn_rows`` and ``fail_rows``."""
    return [
        F.count_if(has_label(label)).alias(f"{label.lower()}_rows") for label in labels
    ]


def flatten(silver: DataFrame) -> DataFrame:
    """Add each parsed struct field as a lowercase top-level column, and the visit date as ``date``."""
    fields = {key.lower(): F.col("device_parsed")[key] for key in DEVICE_KEYS}
    fields |= {key.lower(): F.col("totals_parsed")[key] for key in COUNTER_KEYS}
    return silver.withColumns({**fields, "date": day_of("visitstarttime_ts")})


def clean_sessions(silver: DataFrame) -> DataFrame:
    """Return the flattened CLEAN rows, the only rows included in aggregates."""
    return flatten(silver.filter(has_label(CLEAN)))


def _parse_unquoted_counters(totals: Column) -> Column:
    return parse_fields(totals, build_uniform_schema(COUNTER_KEYS, IntegerType()))


def _parse_lenient_counters(totals: Column) -> Column:
    raw_counters = parse_fields(totals, build_uniform_schema(COUNTER_KEYS))
    return let(
        raw_counters,
        lambda parsed: F.struct(
            *(parse_integer(parsed[key]).alias(key) for key in COUNTER_KEYS)
        ),
    )


def _implies(premise: Column, conclusion: Column) -> Column:
    return ~premise.eqNullSafe(True) | conclusion
