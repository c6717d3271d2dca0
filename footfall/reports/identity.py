"""Identity resolution: group visitor ids into persons by shared login accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.lookup import join_lookup
from footfall.operators.marts import summary_merge_aggs
from footfall.operators.validation import is_valid_visitor_id
from footfall.sources.scratch import materialize

# A visitor id with more accounts than this is treated as a public device.
MAX_PRIVATE_ACCOUNTS = 5


def stitch_visitors(logins: DataFrame, max_accounts: int | None = None) -> DataFrame:
    """Map each visitor who logged in to a ``person_id``, with that person's visitor and account counts.

    A person is a connected component of visitors linked by shared accounts, identified by its minimum visitor id.
    Visitors with more than ``max_accounts`` accounts are excluded from both the graph and the result.
    """
    is_valid_login = F.col("account_id").isNotNull() & is_valid_visitor_id(
        F.col("fullvisitorid")
    )
    links = logins.filter(is_valid_login).select("fullvisitorid", "account_id")
    visitors = links.groupBy("fullvisitorid").agg(
        F.min("account_id").alias("node"),
        F.count_distinct("account_id").alias("accounts"),
    )
    visitors = materialize(
        visitors
        if max_accounts is None
        else visitors.filter(F.col("accounts") <= max_accounts)
    )

    # Only multi-account visitors connect accounts, so components can be computed on a much smaller account graph.
    multi_account_links = join_lookup(
        links,
        visitors.filter(F.col("accounts") > 1).drop("accounts"),
        ["fullvisitorid"],
    )
    edges = multi_account_links.select(
        F.col("account_id").alias("source"), F.col("node").alias("target")
    )
    account_components = materialize(connected_components(edges))

    visitor_components = join_lookup(
        visitors, account_components, ["node"], "left"
    ).select("fullvisitorid", F.coalesce("component", "node").alias("component"))
    persons = (
        visitor_components.unionByName(account_components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("fullvisitorid").alias("person_id"),
            F.count("fullvisitorid").alias("person_visitors"),
            F.greatest(F.count("node"), F.lit(1)).alias("person_accounts"),
        )
    )
    return join_lookup(visitor_components, persons, ["component"]).drop("component")


def summarize_by_person(
    summary: DataFrame, logins: DataFrame, max_accounts: int = MAX_PRIVATE_ACCOUNTS
) -> DataFrame:
    """Aggregate a visitor summary by person. Public devices and visitors who never logged in are not merged."""
    persons = stitch_visitors(logins, max_accounts).select("fullvisitorid", "person_id")
    remapped_visitors = persons.filter(F.col("person_id") != F.col("fullvisitorid"))
    return (
        summary.join(remapped_visitors, "fullvisitorid", "left")
        .groupBy(F.coalesce("person_id", "fullvisitorid").alias("person_id"))
        .agg(F.count("*").alias("visitor_count"), *summary_merge_aggs())
    )
