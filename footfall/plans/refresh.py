"""Run a full refresh of the lake from the raw directory."""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.operators.validation import DEFAULT_POLICY, Policy
from footfall.plans.bronze import ingest
from footfall.plans.gold import ProgressCallback, publish
from footfall.plans.lake import JobReport, Lake
from footfall.plans.silver import refine
from footfall.schemas import EXPORT_COLUMNS

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    raw: str,
    lake: Lake,
    *,
    file_name: str = "",
    columns: Sequence[str] | None = EXPORT_COLUMNS,
    by_header: bool = False,
    policy: Policy = DEFAULT_POLICY,
    retries: int = 0,
    retry_delay: float = 300.0,
    parallel: bool = True,
    on_gold_written: ProgressCallback | None = None,
) -> dict[str, JobReport]:
    """Run the bronze, silver and gold jobs in order, and return each job's report.

    The jobs share only stored tables and fully overwrite their output, so they are safe to retry. A failed job is
    retried up to ``retries`` times, ``retry_delay`` seconds apart, without rerunning upstream jobs. If the final
    attempt fails, its exception is raised and no downstream job starts.
    """
    jobs = {
        "bronze": lambda: ingest(
            spark,
            raw,
            lake.bronze,
            file_name=file_name,
            columns=columns,
            by_header=by_header,
        ),
        "silver": lambda: refine(spark, lake.bronze, lake.silver, policy),
        "gold": lambda: publish(
            spark, lake.silver, lake.gold, parallel=parallel, on_written=on_gold_written
        ),
    }
    return {
        name: _run_with_retries(name, job, retries, retry_delay)
        for name, job in jobs.items()
    }


def _run_with_retries(
    name: str, job: Callable[[], JobReport], retries: int, delay: float
) -> JobReport:
    for _ in range(retries):
        try:
            return job()
        except Exception as error:
            log.warning(
                "the %s job failed and runs again in %g s: %s", name, delay, error
            )
            time.sleep(delay)
    return job()
