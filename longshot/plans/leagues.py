"""Load and publish odds for selected leagues, in standalone or concurrent runs."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.numbers import array_sum
from longshot.functions.times import timestamp_literal
from longshot.operators.keyed import join_lookup, never_broadcast
from longshot.operators.reshape import union_all
from longshot.plans.daily import run_name
from longshot.plans.odds import load_odds
from longshot.plans.publish import publish_odds
from longshot.retries import retry_with_backoff
from longshot.schemas import ODDS, ODDS_KEY, SCORES
from longshot.session import empty_frame, materialize
from longshot.settings import OddsSite
from longshot.sources.dataset import Dataset
from longshot.sources.serving import ServingStore
from longshot.sources.warehouse import ODDS_TABLE, Warehouse

_TARGET_CHECK_ATTEMPTS = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeagueRuns:
    """The ``competition`` and ``id`` of each ``loaded`` record, and whether any were published."""

    loaded: DataFrame
    published: bool


def run_leagues(
    dataset: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    site: OddsSite,
    store: ServingStore | None,
    published_at: datetime,
    league_keys: Sequence[str] | None = None,
) -> LeagueRuns:
    """Load odds for the given leagues (all by default) and publish all their rows.

    The result matches running the leagues sequentially, but they share one scan, one merge and one
    publish. If the load or publish fails, only that step is retried, bisecting the batch to isolate
    the failing leagues. Their errors are raised together after all other leagues finish. Retries
    stop if the store rejects even an empty publish. Safe to call concurrently.
    """
    leagues = dataset.leagues
    if league_keys is not None:
        leagues = leagues.where(F.col("league_key").isin(list(league_keys)))
    competitions = dict(leagues.select("league_key", "competition").collect())
    for key in set(league_keys or ()) - competitions.keys():
        log.warning("there is no league with the key %r", key)
    if not competitions:
        warehouse.odds.create()

    store = store and store.for_run(
        " ".join([run_name(run_time), *sorted(competitions)])
    )

    def load(batch: list[str]) -> DataFrame:
        return load_odds(dataset, warehouse, run_time, site, competitions=batch).records

    def check_store() -> None:
        if store is not None:
            store.merge(ODDS_TABLE, empty_frame(dataset.spark, ODDS), ODDS_KEY)

    selected = sorted(set(competitions.values()))
    loaded, load_errors = _bisect_failures(load, selected, warehouse.odds.create)
    publish = partial(_publish, warehouse, store=store, published_at=published_at)
    published, publish_errors = _bisect_failures(
        publish, sorted(set(selected) - set(load_errors)), check_store
    )

    keys_by_error = defaultdict(list)
    for key, competition in competitions.items():
        if error := (load_errors | publish_errors).get(competition):
            keys_by_error[error].append(key)
    for error, keys in keys_by_error.items():
        error.add_note(f"in the run of {', '.join(keys)}")
    if keys_by_error:
        raise ExceptionGroup(
            "some leagues failed and can be run again alone", list(keys_by_error)
        )
    records = union_all(dataset.spark, loaded, "competition string, id string")
    return LeagueRuns(records, any(published))


def _bisect_failures(
    step: Callable[[list[str]], Any],
    competitions: list[str],
    check_target: Callable[[], None],
) -> tuple[list, dict[str, Exception]]:
    """Run ``step``, bisecting failed batches, and return the results and errors by competition.

    After a failure, ``check_target`` performs an empty write as a health check. If that also keeps
    failing, the target is at fault rather than a league, and the pending batches are aborted.
    """
    pending = [competitions] if competitions else []
    results = []
    errors = {}
    while pending:
        batch = pending.pop()
        try:
            results.append(step(batch))
            continue
        except Exception as error:
            log.warning("a step failed for %d leagues: %s", len(batch), error)
            if mid := len(batch) // 2:
                pending += [batch[mid:], batch[:mid]]
            else:
                errors[batch[0]] = error
        try:
            retry_with_backoff(check_target, _TARGET_CHECK_ATTEMPTS)
        except Exception as error:
            return results, errors | dict.fromkeys(chain(*pending), error)
    return results, errors


def _publish(
    warehouse: Warehouse,
    competitions: list[str],
    store: ServingStore | None,
    published_at: datetime,
) -> bool:
    """Publish odds, then republish rows changed by concurrent runs so that no stale rows remain."""
    table = warehouse.odds
    last_version = table.version_number()
    sent = table.extract(lambda df: df.where(F.col("competition").isin(competitions)))
    published = publish_odds(sent, store, published_at)
    while published and (version := table.version_number()) != last_version:
        last_version = version
        sent = table.extract(partial(_changed_since, sent))
        if sent.isEmpty():
            break
        publish_odds(sent, store, published_at)
    return published


def _changed_since(sent: DataFrame, stored: DataFrame) -> DataFrame:
    return stored.join(never_broadcast(sent), "id", "semi").subtract(sent)


def league_report(
    leagues: DataFrame,
    loaded: DataFrame,
    stored: DataFrame,
    served: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Report each league's load counts and its competition's warehouse and serving table totals.

    An id is ``contested`` if multiple leagues loaded it. Which league owns it depends on the load
    order, so these ids are excluded from the table totals.
    """
    leagues = leagues.select("league_key", "competition")
    run_ts = timestamp_literal(run_time)
    batches = materialize(loaded.distinct().join(leagues, "competition"))
    duplicate_ids = batches.groupBy("id").count().where(F.col("count") > 1)
    published = served.where(F.col("updated_at") == run_ts).select("id", "updated_at")
    batch_counts = (
        join_lookup(
            join_lookup(batches, duplicate_ids, ["id"]),
            never_broadcast(published),
            ["id"],
        )
        .groupBy("league_key")
        .agg(
            F.count("*").alias("loaded"),
            F.count("count").alias("contested"),
            F.count("updated_at").alias("published"),
        )
    )
    warehouse_counts = (
        stored.join(duplicate_ids, "id", "anti")
        .groupBy("competition")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.col("inserted_at") == run_ts).alias("new_rows"),
        )
    )
    goals = array_sum(F.array(*SCORES).cast("array<long>"))
    serving_counts = (
        served.join(duplicate_ids, "id", "anti")
        .groupBy("competition")
        .agg(F.count("*").alias("served_rows"), F.sum(goals).alias("goals"))
    )
    report = leagues
    for counts in (batch_counts, warehouse_counts, serving_counts):
        report = join_lookup(report, counts, counts.columns[:1])
    return report.fillna(0)
