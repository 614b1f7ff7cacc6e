"""Crawler metrics: data loss, coverage and redundant visits."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.ingest import listings, odds, payloads
from longshot.operators.keyed import join_lookup
from longshot.session import materialize
from longshot.settings import OddsSite
from longshot.sources.warehouse import Warehouse

DAILY_SKETCHES = "captured_match_sketches"

_SEASON_KEY = ["competition", "season"]
# 2^14 registers give HyperLogLog a standard error below 1% in about 8 KB.
_SKETCH_BITS = 14
# Pre-merge the scan tasks' sketches in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def capture_funnel(
    pages: DataFrame, raw_payloads: DataFrame, site: OddsSite
) -> DataFrame:
    """Count pages, links, URLs, URLs with documents and statuses per competition and season."""
    links = listings.extract_match_links(pages, site.base_url, keep_empty=True)
    links = materialize(
        links.select(*_SEASON_KEY, "listing_id", "position", "match_url").distinct()
    )
    page_counts = links.groupBy(*_SEASON_KEY).agg(
        F.count_distinct("listing_id").alias("pages"),
        F.count_if(F.isnull("match_url")).alias("empty_pages"),
        F.count("match_url").alias("links"),
    )

    documents = payloads.get_latest_documents(raw_payloads, site.secret)
    has_both = (F.isnotnull("odds_seq") & F.isnotnull("score_seq")).alias("has_both")
    statuses = odds.classify_matches(documents, site.bookmaker).select(
        "match_url", "status", has_both
    )
    urls = links.select(*_SEASON_KEY, "match_url").dropna().distinct()
    status = F.coalesce("status", F.lit(odds.DROPPED))
    url_counts = (
        join_lookup(urls, statuses, ["match_url"])
        .groupBy(*_SEASON_KEY)
        .agg(
            F.count("*").alias("urls"),
            F.count_if("has_both").alias("with_documents"),
            *(F.count_if(status == name).alias(name) for name in odds.STATUSES),
        )
    )
    return page_counts.join(url_counts, _SEASON_KEY, "left").fillna(0)


def daily_sketches(raw_payloads: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the match URLs captured on each ``day``."""
    return raw_payloads.groupBy(F.col("captured_at").cast("date").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("match_url"), _SKETCH_BITS).alias("sketch")
    )


def update_sketches(raw_payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the payloads into the stored daily sketches and return all sketches as written.

    Late and duplicate payloads are safe to merge, so old payloads need not be retained.
    """
    sketches = daily_sketches(raw_payloads)
    stored = warehouse.table(DAILY_SKETCHES)
    if stored.exists():
        combined = sketches.unionByName(stored.read())
        sketches = combined.groupBy("day").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    return warehouse.replace(DAILY_SKETCHES, sketches)


def captured_matches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct URL counts from the sketches.

    The windows process one small row per calendar day, regardless of the number of payloads.
    """
    by_day = Window.orderBy(F.unix_date("day"))
    window_starts = {"urls_week": -6, "urls_to_date": Window.unboundedPreceding}
    return sketches.select(
        "day",
        F.hll_sketch_estimate("sketch").alias("urls_day"),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(by_day.rangeBetween(start, 0))
            ).alias(name)
            for name, start in window_starts.items()
        ),
    )


def hot_match_urls(raw_payloads: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the URLs with about ``share`` of all rows or more, using a frequent-items sketch.

    Every URL with at least that share is reported, and none with less than half of it. The count
    error is at most ``share / 10`` of all rows. Only fixed-size sketches are shuffled.
    """
    max_tracked = F.lit(math.ceil(40 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("match_url"), max_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top_urls = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        raw_payloads.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_urls).alias("match_url", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
    )
