"""Streaming jobs that monitor crawler health and price movements."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from longshot.functions.prices import are_valid_prices
from longshot.functions.times import add_seconds, slot_start, week_number
from longshot.functions.urls import ODDS, SCORE, document_kind
from longshot.ingest import batches, listings, payloads
from longshot.operators.keyed import join_lookup, replace_keys
from longshot.operators.ordered import ordered_groups, previous, running_max
from longshot.operators.reshape import stack_columns
from longshot.schemas import (
    CLOSING,
    FLOAT,
    LONG,
    OPENING,
    OUTCOMES,
    TEXT,
    TIME,
    struct_of,
)
from longshot.session import materialize
from longshot.settings import Secrets
from longshot.sources.tables import KeyedTable, TableLayout
from longshot.sources.warehouse import Warehouse
from longshot.streaming.landing import Landing
from longshot.streaming.repeats import deduplicate_stream

MONITOR_NAMES = ("decode_health", "price_alerts", "capture_visits", "uncaptured_links")

SECONDS_PER_HOUR = 3600
# Alert when an hour has at least this many failures and a failure rate of at least 1/denominator.
ALERT_MIN_FAILURES = 5
ALERT_RATE_DENOMINATOR = 5
# Slightly above 0.9 so that a drop of exactly 10% counts despite float32 rounding.
SHORTENED_RATIO_THRESHOLD = 0.9001
# Session gap in seconds: a longer period of inactivity ends a match page visit.
VISIT_GAP = 30

_BOOLEAN = BooleanType()
_PAYLOAD_KINDS = (ODDS, SCORE)


def _weekly_layout(keys: Sequence[str], time_column: str, **columns) -> TableLayout:
    return TableLayout(
        struct_of(**columns), keys, period_column=time_column, period_of=week_number
    )


_LAYOUTS = {
    "decode_health": _weekly_layout(
        ["hour_start"],
        "hour_start",
        hour_start=TIME,
        responses=LONG,
        failures=LONG,
        failure_rate=DoubleType(),
        alert=_BOOLEAN,
    ),
    "price_alerts": TableLayout(
        struct_of(
            id=TEXT,
            outcome=TEXT,
            signals=LONG,
            first_at=TIME,
            last_at=TIME,
            opening_price=FLOAT,
            alert_price=FLOAT,
        ),
        ["id", "outcome"],
    ),
    "capture_slots": _weekly_layout(
        ["match_url", "slot"],
        "slot",
        match_url=TEXT,
        slot=TIME,
        started_at=TIME,
        ended_at=TIME,
        responses=LONG,
        odds_responses=LONG,
        score_responses=LONG,
    ),
    "answered_hours": _weekly_layout(
        ["match_url", "hour_start"],
        "hour_start",
        match_url=TEXT,
        hour_start=TIME,
        last_odds=TIME,
        last_score=TIME,
        next_odds=TIME,
        next_score=TIME,
    ),
    "uncaptured_links": _weekly_layout(
        ["listing_id", "match_url", "fetched_at"],
        "fetched_at",
        listing_id=LONG,
        match_url=TEXT,
        competition=TEXT,
        fetched_at=TIME,
        has_odds=_BOOLEAN,
        has_score=_BOOLEAN,
    ),
}


def get_monitor_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return a monitor table by name. Each job's docstring lists the tables it maintains."""
    return warehouse.keyed_table(f"monitors/{name}", _LAYOUTS[name])


def read_monitor_results(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current results of a monitor in ``MONITOR_NAMES``. Visits are built on read."""
    if name == "capture_visits":
        return build_visits(get_monitor_table(warehouse, "capture_slots").read())
    return get_monitor_table(warehouse, name).read()


def _write_aggregation_stream(
    name: str, agg_df: DataFrame, landing: Landing, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a monitor table."""
    table = get_monitor_table(warehouse, name)
    upsert = partial(table.merge, combine=partial(replace_keys, keys=table.layout.keys))
    return landing.start_stateful(name, agg_df, warehouse, upsert)


def monitor_decode_health(
    landing: Landing, warehouse: Warehouse, secret: Secrets
) -> StreamingQuery:
    """Maintain ``decode_health``: the hourly decode failure rate of the feeds.

    A spike means that the site has changed its secret or blocked the crawler.
    """
    responses = F.col("responses")
    failures = F.col("failures")
    feeds_df = payloads.decode(payloads.route_feeds(landing.stream("payloads")), secret)
    hourly_df = (
        deduplicate_stream(feeds_df.select("seq", "captured_at", "reason"), ["seq"])
        .groupBy(slot_start(F.col("captured_at"), SECONDS_PER_HOUR).alias("hour_start"))
        .agg(F.count("*").alias("responses"), F.count("reason").alias("failures"))
        .withColumn("failure_rate", failures / responses)
        .withColumn(
            "alert",
            (failures >= ALERT_MIN_FAILURES)
            & (failures * ALERT_RATE_DENOMINATOR >= responses),
        )
    )
    return _write_aggregation_stream("decode_health", hourly_df, landing, warehouse)


def watch_prices(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``price_alerts``: each match and outcome whose price has shortened by 10% or more.

    An alert records the prices of its first signal and is not retracted if the price recovers.
    """
    price_columns = ("opening_price", "alert_price")
    stacked_prices = stack_columns(
        outcome=OUTCOMES,
        opening_price=[F.col(name) for name in OPENING],
        alert_price=[F.col(name) for name in CLOSING],
    )
    is_shortened = (
        F.try_divide("alert_price", "opening_price") < SHORTENED_RATIO_THRESHOLD
    )
    signals_df = (
        batches.clean_batches(landing.stream("odds_batches"))
        .select("id", *batches.BATCH_ORDER, stacked_prices)
        .where(are_valid_prices(*price_columns) & is_shortened)
    )
    alerts_df = (
        deduplicate_stream(signals_df, ["seq", "outcome"])
        .groupBy("id", "outcome")
        .agg(
            F.count("*").alias("signals"),
            F.min(F.struct(*batches.BATCH_ORDER, *price_columns)).alias("first"),
            F.max("updated_at").alias("last_at"),
        )
        .select("*", "first.*")
        .withColumnRenamed("updated_at", "first_at")
    )
    return _write_aggregation_stream("price_alerts", alerts_df, landing, warehouse)


def watch_visits(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``capture_slots``, which ``build_visits`` sessionizes into page visits.

    The slot length equals the session gap, so a slot never contains two visits. A late payload
    updates only one slot, even when it merges two visits.
    """
    captured_at = F.col("captured_at")
    captures_df = landing.stream("payloads").withColumn(
        "kind", document_kind(F.col("response_url"))
    )
    slots_df = (
        deduplicate_stream(
            captures_df.select("seq", "match_url", captured_at, "kind"), ["seq"]
        )
        .groupBy("match_url", slot_start(captured_at, VISIT_GAP).alias("slot"))
        .agg(
            F.min(captured_at).alias("started_at"),
            F.max(captured_at).alias("ended_at"),
            F.count("*").alias("responses"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_responses")
                for kind in _PAYLOAD_KINDS
            ),
        )
    )
    return _write_aggregation_stream("capture_slots", slots_df, landing, warehouse)


def build_visits(slots_df: DataFrame) -> DataFrame:
    """Sessionize slots into match page visits, flagging those with both odds and score responses."""
    is_same_visit = F.col("started_at") <= add_seconds(
        F.col("last_heard_at"), VISIT_GAP
    )
    count_columns = ("responses", "odds_responses", "score_responses")
    return (
        ordered_groups(slots_df, ["match_url"], ["slot"])
        .scan(last_heard_at=previous(F.col("ended_at")))
        .scan(
            visit=running_max(
                F.when(~is_same_visit.eqNullSafe(True), F.col("started_at"))
            )
        )
        .rows.groupBy("match_url", F.col("visit").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumn("complete", F.least("odds_responses", "score_responses") > 0)
    )


def monitor_uncaptured_links(
    landing: Landing, warehouse: Warehouse, base_url: str
) -> StreamingQuery:
    """Maintain ``uncaptured_links``: listed matches missing a response within the next hour.

    A stream-stream join would pair every link with every payload for a popular match. Instead,
    ``answered_hours`` stores, per URL, kind and clock hour, the last response in that hour and
    the first in the next. These two are enough to check any link fetched in that hour.
    """
    responses_table = get_monitor_table(warehouse, "answered_hours")
    queue_table = get_monitor_table(warehouse, "uncaptured_links")
    link_keys = list(queue_table.layout.keys)
    link_columns = [*link_keys, "competition"]

    links_df = listings.extract_match_links(
        landing.stream("listing_pages"), base_url
    ).select(*link_columns)
    feeds_df = payloads.route_feeds(landing.stream("payloads")).select(
        "match_url", "kind", "captured_at"
    )
    events_df = links_df.unionByName(feeds_df.dropna(), allowMissingColumns=True)

    def update_queue(pending_df: DataFrame, checked_df: DataFrame) -> DataFrame:
        uncaptured_df = checked_df.where(~(F.col("has_odds") & F.col("has_score")))
        return pending_df.join(checked_df, link_keys, "anti").unionByName(uncaptured_df)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        responses_df = batch_df.where(F.isnotnull("kind"))
        responses_table.merge(
            _aggregate_responses_by_hour(responses_df),
            lambda old, new: _merge_hourly_aggregates(old.unionByName(new)),
        )
        affected_df = filter_captured_links(queue_table.read(), responses_df)
        candidates_df = (
            batch_df.where(F.isnull("kind"))
            .select(*link_columns)
            .union(affected_df.select(*link_columns))
            .distinct()
        ).withColumn("hour_start", slot_start(F.col("fetched_at"), SECONDS_PER_HOUR))
        checked_df = join_lookup(
            candidates_df,
            responses_table.read_parts_of(candidates_df),
            responses_table.layout.keys,
        )
        queue_table.merge(
            checked_df.select(
                *link_columns, *map(_has_timely_response, _PAYLOAD_KINDS)
            ),
            update_queue,
        )

    return landing.start("uncaptured_links", events_df, warehouse, process_batch)


def filter_captured_links(links_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Semi-join links to the distinct match URLs of the captured payloads."""
    return join_lookup(
        links_df, captures_df.select("match_url").distinct(), ["match_url"], "semi"
    )


def _aggregate_responses_by_hour(responses_df: DataFrame) -> DataFrame:
    captured_at = F.col("captured_at")
    hour = slot_start(captured_at, SECONDS_PER_HOUR)
    stacked_hours = stack_columns(
        hour_start=[hour, add_seconds(hour, -SECONDS_PER_HOUR)], role=["last", "next"]
    )
    timestamp_columns = {
        f"{role}_{kind}": F.when(
            (F.col("role") == role) & (F.col("kind") == kind), captured_at
        )
        for role in ("last", "next")
        for kind in _PAYLOAD_KINDS
    }
    return _merge_hourly_aggregates(
        responses_df.select("*", stacked_hours).withColumns(timestamp_columns)
    )


def _merge_hourly_aggregates(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("match_url", "hour_start").agg(
        *(F.max(f"last_{kind}").alias(f"last_{kind}") for kind in _PAYLOAD_KINDS),
        *(F.min(f"next_{kind}").alias(f"next_{kind}") for kind in _PAYLOAD_KINDS),
    )


def _has_timely_response(kind: str) -> Column:
    fetched_at = F.col("fetched_at")
    is_timely = (F.col(f"last_{kind}") >= fetched_at) | (
        F.col(f"next_{kind}") <= add_seconds(fetched_at, SECONDS_PER_HOUR)
    )
    return is_timely.eqNullSafe(True).alias(f"has_{kind}")
