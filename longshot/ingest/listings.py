"""Build crawl URLs, track landed listing pages and extract match links for the odds site."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from longshot.ingest.markup import parse_match_links, page_count
from longshot.operators.keyed import join_lookup, latest_per_key
from longshot.operators.reshape import stack_columns
from longshot.schemas import INT, TEAMS, TEXT, struct_of

CURRENT, HISTORIC = "current", "historic"
CRAWL_MODES = (CURRENT, HISTORIC)

# Ordering columns for links to the same match; the highest value is the latest.
LINK_ORDER = ("fetched_at", "listing_id", "position")

_LINKS_SCHEMA = ArrayType(
    struct_of(position=INT, href=TEXT, home_team=TEXT, away_team=TEXT)
)


def parse_links(html: Column) -> Column:
    """Parse a page's match links into an array of (position, href, home_team, away_team)."""
    arrow_type = to_arrow_type(_LINKS_SCHEMA)

    @F.arrow_udf(_LINKS_SCHEMA)
    def read_links(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_match_links(page.as_py() or "") for page in pages], arrow_type
        )

    return read_links(html)


def parse_page_count(html: Column) -> Column:
    """Parse a listing's page count from its pagination links."""

    @F.arrow_udf(INT)
    def read_page_count(pages: pa.Array) -> pa.Array:
        return pa.array([page_count(page.as_py() or "") for page in pages], pa.int32())

    return read_page_count(html)


def extract_match_links(
    pages: DataFrame, base_url: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per match link on each page. Duplicate pages produce duplicate rows.

    With ``keep_empty``, a page without links produces one row with null link columns.
    """
    links = (F.inline_outer if keep_empty else F.inline)(parse_links(F.col("html")))
    return pages.select(
        "listing_id", "competition", "season", "fetched_at", links
    ).select(
        "listing_id",
        "position",
        "competition",
        "season",
        "fetched_at",
        F.concat(F.lit(base_url), "href").alias("match_url"),
        *TEAMS,
    )


def get_latest_links(links: DataFrame) -> DataFrame:
    """Return the latest link per match URL, which determines its competition, season and teams."""
    return latest_per_key(links, ["match_url"], LINK_ORDER)


def filter_pages_by_mode(pages: DataFrame, mode: str) -> DataFrame:
    """Keep season archives (``HISTORIC``) or upcoming matches and recent results (``CURRENT``)."""
    if mode not in CRAWL_MODES:
        raise ValueError(f"the crawl mode must be one of {CRAWL_MODES}, not {mode!r}")
    is_archive = F.endswith(
        "url", F.format_string("/%s-%s/results/", "competition", "season")
    )
    return pages.where(is_archive if mode == HISTORIC else ~is_archive)


def build_crawl_urls(
    leagues: DataFrame, fixtures: DataFrame, base_url: str, current_season: str
) -> DataFrame:
    """Build each league's crawl URLs: two for the current season, one archive per other season."""
    league_url = F.concat_ws(
        "/", F.lit(f"{base_url}/football"), "country", "competition"
    )
    current = leagues.select(
        "league_key",
        F.lit(current_season).alias("season"),
        F.lit(CURRENT).alias("mode"),
        stack_columns(
            url=[F.concat(league_url, F.lit(suffix)) for suffix in ("/", "/results/")]
        ),
    )
    seasons = fixtures.where(F.col("season") != current_season).select(
        "league", "season"
    )
    historic = leagues.join(seasons.distinct(), "league").select(
        "league_key",
        "season",
        F.lit(HISTORIC).alias("mode"),
        F.format_string("%s-%s/results/", league_url, "season").alias("url"),
    )
    return current.unionByName(historic)


def with_landed_pages(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the landed page count and latest fetch time to each listing URL."""
    page_stats = pages.groupBy("url").agg(
        F.count_distinct("listing_id").alias("landed_pages"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return join_lookup(urls, page_stats, ["url"]).fillna(0, "landed_pages")


def enumerate_pages(pages: DataFrame) -> DataFrame:
    """List the pages expected from each listing's latest first page, flagging those that landed.

    A page counts as landed only if it was fetched no earlier than that first page. Page counts
    are parsed before selecting the latest first page, to avoid shuffling HTML.
    """
    first_pages = pages.where(F.col("page_no") == 1).select(
        "url",
        "fetched_at",
        "listing_id",
        parse_page_count(F.col("html")).alias("page_count"),
    )
    expected_pages = (
        latest_per_key(first_pages, ["url"], ["fetched_at", "listing_id"])
        .where(F.col("page_count") > 0)
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), "page_count")))
    )
    fetched_pages = (
        pages.where(F.isnotnull("html"))
        .groupBy("url", "page_no")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    has_landed = F.coalesce(
        F.col("last_fetched_at") >= F.col("fetched_at"), F.lit(False)
    )
    return expected_pages.join(fetched_pages, ["url", "page_no"], "left").select(
        "url", "page_no", "page_count", has_landed.alias("landed")
    )
