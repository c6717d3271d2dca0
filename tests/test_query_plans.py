"""Tests for properties of Spark's physical plans that determine performance at scale."""

import re

import pytest

from footfall.feeds import FeedReader
from footfall.operators import marts
from footfall.plans.silver import write_silver
from footfall.reports.customers import top_spenders
from footfall.reports.estimates import sample_visitors
from footfall.reports.traffic import active_users, kpis_by_period
from footfall.sources.tables import read_table

TOTALS_PARSE_MARKER = "from_json(StructField(visits"
DEVICE_PARSE_MARKER = "from_json(StructField(browser"


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def silver(spark, small_feeds):
    return FeedReader(spark, small_feeds).silver()


def test_validation_uses_no_shuffle_or_python_udfs(plan_of, silver):
    assert not re.search("Exchange|Python|Arrow", plan_of(marts.session_facts(silver)))


@pytest.mark.parametrize(
    ("mart", "device_parses"), [(marts.daily_kpis, 0), (marts.device_performance, 1)]
)
def test_json_is_parsed_once_and_only_if_needed(plan_of, silver, mart, device_parses):
    plan = plan_of(mart(silver))
    assert (plan.count(TOTALS_PARSE_MARKER), plan.count(DEVICE_PARSE_MARKER)) == (
        1,
        device_parses,
    )


def test_raw_column_filters_are_pushed_below_json_parsing(plan_of, silver):
    plan = plan_of(sample_visitors(silver))
    assert plan.rindex("xxhash64") > plan.rindex(TOTALS_PARSE_MARKER)


@pytest.mark.parametrize(
    "mart", [marts.daily_kpis, marts.visitor_summary, marts.device_performance]
)
def test_aggregates_use_partition_and_column_pruning(
    spark, plan_of, silver, tmp_path, mart
):
    write_silver(silver, str(tmp_path))
    plan = plan_of(mart(read_table(spark, str(tmp_path))))
    assert re.search(r"PartitionFilters: \[[^\]]*= CLEAN", plan)
    assert not re.search(r"ReadSchema: .*\b(totals|device|hits|trafficsource):", plan)


@pytest.mark.parametrize("report", [kpis_by_period, active_users])
def test_multi_period_distinct_counts_use_single_scan(plan_of, silver, report):
    assert plan_of(report(silver)).count("FileScan") == 1


def test_top_n_applies_partial_limit_before_shuffle(plan_of, silver):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(top_spenders(silver)))
