"""Attribute purchases and revenue to marketing channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_purchase, positive_or_zero, sum_columns
from footfall.operators.markov import compute_expected_visits
from footfall.operators.ordered import (
    first_after,
    last_before,
    scan_groups,
    preceding_sum,
)
from footfall.reports.journeys import (
    SESSION_ORDER,
    scan_visitor_histories,
    get_visitor_histories,
)
from footfall.sources.scratch import materialize, materialize_with_metric

# Event kinds in a visitor's timeline. Besides the sessions, each purchase adds two markers: one before the
# first day of its look-back window and one right after the purchase.
_OPENS, _SESSION, _CLOSES = -1, 0, 1
_TIMELINE_ORDER = ("day", "in_day", *SESSION_ORDER, "kind")

_PATH_SEPARATOR = " > "

# Revenue shares are added when a look-back window opens and subtracted when it closes. Decimals cancel
# exactly; doubles would carry a rounding error into later sessions.
_SHARE_TYPE = "decimal(38,18)"


def touch_attribution(silver: DataFrame, look_back_days: int = 30) -> DataFrame:
    """Compute revenue per channel under first-touch, last-touch and linear attribution.

    A purchase's touches are its own session and the visitor's earlier sessions within ``look_back_days``.
    Purchase-touch pairs are never built, since they grow as purchases times sessions for a high-volume visitor.
    Instead, one timeline scan counts each purchase's touches, and a second keeps a running sum of the revenue
    shares of all open look-back windows.
    """
    sessions = materialize(
        get_visitor_histories(
            silver,
            "channelgrouping",
            positive_or_zero("transactionrevenue").alias("revenue"),
        )
    )
    purchases = materialize(_get_purchases_with_touches(sessions, look_back_days))

    sign = -F.col("kind")
    markers = _build_timeline_events(
        purchases, [_OPENS, _CLOSES], look_back_days
    ).select(
        "fullvisitorid",
        *_TIMELINE_ORDER,
        (sign * F.col("revenue") / F.col("touches")).cast(_SHARE_TYPE).alias("share"),
    )
    timeline = _build_timeline_events(sessions.drop("revenue"), [_SESSION]).unionByName(
        markers, allowMissingColumns=True
    )
    credited = scan_groups(
        timeline,
        ["fullvisitorid"],
        _TIMELINE_ORDER,
        open=preceding_sum(sign),
        credit=preceding_sum(F.col("share")),
    )
    touches = credited.filter((F.col("kind") == _SESSION) & (F.col("open") > 0)).select(
        "channelgrouping", "credit"
    )

    first_touch = purchases.select(
        F.col("first_channel").alias("channelgrouping"), F.col("revenue").alias("first")
    )
    last_touch = purchases.select("channelgrouping", F.col("revenue").alias("last"))
    return (
        touches.unionByName(first_touch, allowMissingColumns=True)
        .unionByName(last_touch, allowMissingColumns=True)
        .groupBy("channelgrouping")
        .agg(
            F.sum("first").alias("first_touch_revenue"),
            F.sum("last").alias("last_touch_revenue"),
            F.sum("credit").cast("double").alias("linear_revenue"),
        )
        .fillna(0)
    )


def _get_purchases_with_touches(sessions: DataFrame, look_back_days: int) -> DataFrame:
    """Return the sessions with revenue, each with its number of ``touches`` and the ``first_channel`` among them."""
    is_session = F.col("kind") == _SESSION
    has_revenue = F.col("revenue") > 0
    window_starts = _build_timeline_events(
        sessions.filter(has_revenue), [_OPENS], look_back_days
    )
    scanned = scan_groups(
        _build_timeline_events(sessions, [_SESSION]).unionByName(window_starts),
        ["fullvisitorid"],
        _TIMELINE_ORDER,
        sessions_before=preceding_sum(is_session.cast("int")),
        next_session=first_after(F.when(is_session, F.struct("channelgrouping"))),
    )
    return (
        scanned.filter(has_revenue)
        .groupBy(*sessions.columns)
        .agg(
            (F.max("sessions_before") - F.min("sessions_before") + 1).alias("touches"),
            F.max(F.when(~is_session, F.col("next_session.channelgrouping"))).alias(
                "first_channel"
            ),
        )
    )


def _build_timeline_events(
    sessions: DataFrame, event_kinds: list[int], look_back_days: int = 0
) -> DataFrame:
    is_window_start = F.col("kind") == _OPENS
    return sessions.withColumn("kind", F.explode(F.lit(event_kinds))).withColumns(
        {
            "day": F.when(
                is_window_start, F.date_sub("date", look_back_days)
            ).otherwise(F.col("date")),
            "in_day": ~is_window_start,
        }
    )


def purchase_paths(silver: DataFrame) -> DataFrame:
    """Compute journeys, purchases, buyers, revenue and conversion rate for each channel path that led to a purchase.

    Visitor histories are split into journeys after each purchase. Consecutive sessions in the same channel collapse
    into one step, and a null channel is shown as ``(none)``.
    """
    channel = F.col("channel")
    previous = F.col("previous")
    columns = [
        F.coalesce("channelgrouping", F.lit("(none)")).alias("channel"),
        is_purchase().alias("purchase"),
    ]
    scanned = scan_visitor_histories(
        get_visitor_histories(silver, *columns, "transactionrevenue"),
        journey=preceding_sum(F.col("purchase").cast("int")),
        previous=last_before(F.struct("channel", "purchase")),
    )
    is_new_step = previous.isNull() | previous.purchase | (previous.channel != channel)
    steps = materialize(
        scanned.withColumn("step", F.when(is_new_step, channel)).filter(
            is_new_step | F.col("purchase")
        )
    )

    # Skip journeys longer than any converting path: they cannot match one, and a crawler's could be too large to collect.
    journey_keys = ["fullvisitorid", "journey"]
    path_length = F.sum(F.length("step") + len(_PATH_SEPARATOR))
    journey_lengths = steps.groupBy(*journey_keys).agg(
        path_length.alias("length"), F.max("purchase").alias("purchase")
    )
    journey_lengths, max_path_length = materialize_with_metric(
        journey_lengths, F.max(F.when(F.col("purchase"), F.col("length")))
    )
    ordered_steps = F.sort_array(F.collect_list(F.struct(*SESSION_ORDER, "step")))[
        "step"
    ]
    revenue = F.sum(F.when(F.col("purchase"), F.col("transactionrevenue")))
    return (
        steps.join(
            journey_lengths.filter(F.col("length") <= max_path_length),
            journey_keys,
            "left_semi",
        )
        .groupBy(F.struct(*journey_keys).alias("key"))
        .agg(
            F.array_join(ordered_steps, _PATH_SEPARATOR).alias("path"),
            F.max("purchase").alias("purchase"),
            F.coalesce(revenue, F.lit(0)).alias("revenue"),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("journeys"),
            F.count_if("purchase").alias("purchases"),
            F.count_distinct(
                F.when(F.col("purchase"), F.col("key.fullvisitorid"))
            ).alias("buyers"),
            *sum_columns("revenue"),
        )
        .filter(F.col("purchases") > 0)
        .withColumn("conversion_rate", F.col("purchases") / F.col("journeys"))
    )


def removal_effects(silver: DataFrame) -> DataFrame:
    """Attribute purchases to channels by removal effect: the drop in conversion probability without the channel.

    Visitor histories are split into journeys after each purchase and modeled as a first-order Markov chain, in which
    journeys that enter a removed channel never convert. The drop is the probability of reaching the channel times
    that of converting from it. Both derive from the chain's expected visits, so the chain is solved once rather
    than once per channel. Effects are null if there are no purchases.
    """
    # Wrap the channel in a struct so that a null channel is treated as a regular state.
    scanned = scan_visitor_histories(
        get_visitor_histories(
            silver, "channelgrouping", is_purchase().alias("purchase")
        ),
        previous=last_before(
            F.struct(F.struct("channelgrouping").alias("state"), "purchase")
        ),
    )
    source = F.when(~F.col("previous.purchase"), F.col("previous.state"))
    transitions = materialize(
        scanned.groupBy(
            source.alias("source"), F.struct("channelgrouping").alias("target")
        ).agg(F.count("*").alias("sessions"), F.count_if("purchase").alias("purchases"))
    )

    # Drop self-transitions, so ``stays`` counts entries into a channel. This leaves conversion probabilities unchanged
    # and keeps the chain well conditioned when a high-volume visitor repeats a channel millions of times.
    is_state_change = ~F.col("source").eqNullSafe(F.col("target"))
    states = transitions.groupBy("target").agg(
        *sum_columns("sessions", "purchases"),
        F.sum(F.when(is_state_change, F.col("sessions"))).alias("stays"),
    )
    transition_probs = (
        transitions.filter(is_state_change)
        .join(states.select(F.col("target").alias("source"), "stays"), "source")
        .select(
            "source", "target", (F.col("sessions") / F.col("stays")).alias("weight")
        )
    )
    return _compute_removal_effects(
        states,
        compute_expected_visits(
            transition_probs, states.select(F.col("target").alias("state"))
        ),
    )


def _compute_removal_effects(
    states: DataFrame, expected_visits: DataFrame
) -> DataFrame:
    """Compute each channel's removal effect from its ``stays``, ``purchases`` and the expected visits between channels.

    Dividing a channel's entry count (``stays``) by its expected visits to itself gives the number of journeys that
    reach it. Multiplying by their conversion probability gives the purchases ``lost`` without the channel.
    """

    def diagonal_value(column: str) -> Column:
        return F.sum(F.when(F.col("source") == F.col("target"), F.col(column)))

    conversion_prob = F.sum(F.col("weight") * F.col("purchases") / F.col("stays"))
    journeys_reaching = diagonal_value("stays") / diagonal_value("weight")
    per_channel = materialize(
        expected_visits.join(states, "target")
        .groupBy(F.col("source.channelgrouping").alias("channelgrouping"))
        .agg(
            diagonal_value("sessions").alias("sessions"),
            diagonal_value("purchases").alias("purchases"),
            (journeys_reaching * conversion_prob).alias("lost"),
        )
    )
    total_purchases, total_lost = (
        per_channel.agg(F.sum(name)).scalar() for name in ("purchases", "lost")
    )
    return per_channel.select(
        "channelgrouping",
        "sessions",
        F.try_divide(F.least("lost", total_purchases), total_purchases).alias(
            "removal_effect"
        ),
        (total_purchases * F.try_divide("lost", total_lost)).alias(
            "attributed_purchases"
        ),
    )
