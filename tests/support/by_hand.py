"""Expected results of the page and payload jobs, computed row by row in plain Python.

SQL can neither decrypt payloads nor parse HTML, so these reference implementations replace SQL
definitions. Each query function is named after its query and takes a data directory.
"""

import base64
import json
import math
import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter
from statistics import fmean, median
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from longshot.defaults import NEXT_SECRET, PUBLISHED_AT, REPLAYED_AT, RUN_TIME, SITE
from longshot.ingest.odds import RECORD_COLUMNS
from longshot.schemas import (
    CLOSING,
    FIXTURE_KEY,
    GOALS,
    OPENING,
    OUTCOMES,
    PRICES,
    SCORES,
    SNAPSHOTS,
)
from tests.support.landed import aes_cbc
from tests.support.tables import as_text, run_reference_query, read_rows

MARKET_PATH = ("d", "oddsdata", "back", "E-1-2-0-0-0")
link_recency_key = itemgetter("fetched_at", "listing_id", "position")
season_key = itemgetter("competition", "season")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def _read_deduplicated(data_dir, table, key):
    return sorted(
        {row[key]: row for row in read_rows(data_dir, table)}.values(),
        key=itemgetter(key),
    )


def _read_pages(data_dir):
    return _read_deduplicated(data_dir, "listing_pages", "listing_id")


def _read_payloads(data_dir):
    return _read_deduplicated(data_dir, "payloads", "seq")


class _HtmlTree(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {k: v or "" for k, v in reversed(attrs)}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def of_class(self, token, tag=None):
        return [
            e for e in self.path[0].iter(tag) if token in e.get("class", "").split()
        ]


def extract_links(html):
    for position, block in enumerate(_HtmlTree(html).of_class("hover:bg-[#f9e9cc]"), 1):
        anchors = block.findall(".//a")
        if anchors and "href" in anchors[0].attrib:
            titles = [anchor.get("title") for anchor in anchors if anchor.get("title")]
            yield position, anchors[0].get("href"), *(titles + [None, None])[:2]


@cache
def collect_match_links(data_dir):
    return [
        page
        | dict(
            position=n, match_url=SITE.base_url + href, home_team=home, away_team=away
        )
        for page in _read_pages(data_dir)
        for n, href, home, away in extract_links(page["html"])
    ]


def enumerate_listing_pages(data_dir):
    for url, pages in group_rows(_read_pages(data_dir), itemgetter("url")).items():
        first_pages = [page for page in pages if page["page_no"] == 1]
        if not first_pages:
            continue
        first_page = max(first_pages, key=itemgetter("fetched_at", "listing_id"))
        pagination_links = _HtmlTree(first_page["html"]).of_class(
            "pagination-link", "a"
        )
        page_numbers = [anchor.get("data-number", "") for anchor in pagination_links]
        page_count = max(
            (int(n) for n in page_numbers if re.fullmatch("[0-9]{1,4}", n)), default=1
        )
        fresh_pages = [
            p
            for p in pages
            if p["html"] is not None and p["fetched_at"] >= first_page["fetched_at"]
        ]
        for page_no in range(1, page_count + 1):
            landed = any(page["page_no"] == page_no for page in fresh_pages)
            yield dict(url=url, page_no=page_no, page_count=page_count, landed=landed)


def _decode_base64(text, repair):
    cleaned = re.sub("[^A-Za-z0-9+/=]", "", text)
    return base64.b64decode(cleaned + "==" if repair else cleaned)


@cache
def _decrypt(ciphertext, vector, secret):
    if (
        not ciphertext
        or len(ciphertext) % 16
        or not re.fullmatch("[0-9a-fA-F]{32}", vector)
    ):
        raise ValueError("not whole blocks")
    padded = aes_cbc(ciphertext, bytes.fromhex(vector), encrypt=False, key=secret.key())
    if not 1 <= padded[-1] <= 16 or not padded.endswith(padded[-1:] * padded[-1]):
        raise ValueError("bad padding")
    return padded[: -padded[-1]]


def _decode_envelope(body, lenient=False, secret=SITE.secret):
    try:
        ciphertext_b64, iv_hex = (
            _decode_base64(body or "", not lenient).decode().split(":")
        )
        plaintext = _decrypt(
            _decode_base64(ciphertext_b64, not lenient), iv_hex, secret
        )
        return plaintext.decode(errors="ignore" if lenient else "strict")
    except ValueError:
        return None


def decode_payloads(data_dir):
    for row in _read_payloads(data_dir):
        plaintext = _decode_envelope(row["body"])
        yield row | dict(decoded=plaintext is not None, plaintext=plaintext)


def decode_payloads_lenient(data_dir):
    for row in _read_payloads(data_dir):
        yield dict(
            seq=row["seq"], plaintext=_decode_envelope(row["body"], lenient=True) or ""
        )


def _payload_kind(payload):
    url = payload["response_url"]
    if ".dat" not in url:
        return None
    return (
        "odds"
        if "match-event" in url
        else "score" if "postmatch-score" in url else None
    )


@cache
def _get_latest_documents(data_dir, second_secret=None):
    latest = defaultdict(dict)
    for row in decode_payloads(data_dir):
        if second_secret and not row["decoded"]:
            row["plaintext"] = _decode_envelope(row["body"], secret=second_secret)
        if row["plaintext"] is not None and (kind := _payload_kind(row)):
            latest[row["match_url"]] |= {
                f"{kind}_seq": row["seq"],
                f"{kind}_doc": row["plaintext"],
            }
    return dict(latest)


def pair_match_payloads(data_dir, wanted=lambda page: True, second_secret=None):
    links = sorted(filter(wanted, collect_match_links(data_dir)), key=link_recency_key)
    defaults = dict.fromkeys(("odds_seq", "score_seq", "odds_doc", "score_doc"))
    for url, link in {link["match_url"]: link for link in links}.items():
        yield link | defaults | _get_latest_documents(data_dir, second_secret).get(
            url, {}
        )


def _get_nested_value(value, *keys):
    """Return the value at a key path; raise KeyError on a missing key, TypeError on a non-dict."""
    for key in keys:
        if not isinstance(value, dict):
            raise TypeError(key)
        value = value[key]
    return value


def _get_json_value_or_none(text, *keys):
    try:
        return _get_nested_value(json.loads(text or ""), *keys)
    except (ValueError, KeyError, TypeError):
        return None


def _parse_number(value):
    match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", str(value)
    )
    return float(value) if match else math.nan


def price(value):
    with np.errstate(over="ignore"):
        float32_value = float(np.float32(_parse_number(value)))
    return float32_value if math.isfinite(float32_value) else None


def score(value):
    number = _parse_number(value)
    return int(number) if number.is_integer() and -(2**31) <= number < 2**31 else None


def _time(seconds):
    if type(seconds) not in (int, float) or not -62135596800 <= seconds < 253402300800:
        raise TypeError(seconds)
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _parse_odds_record(odds_doc, score_doc, bookie):
    status = "complete"
    try:
        odds, result = json.loads(odds_doc or ""), json.loads(score_doc or "")
        closing, opening = (
            _get_nested_value(odds, *MARKET_PATH, key, bookie)
            for key in ("odds", "openingOdd")
        )
        times = [
            _get_nested_value(odds, *MARKET_PATH, key, bookie, "0")
            for key in ("changeTime", "openingChangeTime")
        ]
        result = _get_nested_value(result, "d")
        try:
            scores = [
                score(_get_nested_value(result, key))
                for key in ("homeResult", "awayResult")
            ]
        except KeyError:
            status, scores = "no_score", [None, None]
        times = [_time(seconds) for seconds in times]
        prices = [
            price(_get_nested_value(quote, key))
            for quote in (opening, closing)
            for key in "012"
        ]
    except (ValueError, KeyError):
        return dict(status="dropped")
    except TypeError:
        if status == "no_score":
            return dict(status="dropped")
        status, times = "sentinel", [datetime(1899, 1, 1)] * 2
        prices, scores = [None] * 6, [None] * 2
    columns = ("status", "closing_time", "opening_time", *PRICES, *SCORES)
    return dict(zip(columns, (status, *times, *prices, *scores)))


def classify_odds_records(data_dir, bookie="16", **pages):
    for match in pair_match_payloads(data_dir, **pages):
        yield match | _parse_odds_record(match["odds_doc"], match["score_doc"], bookie)


def extract_match_id(url):
    match_path = re.sub("^([^/]*/){0,6}", "", url)
    return match_path.rpartition("-")[2].partition("/")[0]


def extract_odds(data_dir, **pages):
    for match in classify_odds_records(data_dir, **pages):
        if match["status"] != "dropped" and (
            id_ := extract_match_id(match["match_url"])
        ):
            yield match | dict(id=id_, bookie="book-a")


def load_odds(data_dir, run_time=RUN_TIME, **pages):
    table = {
        row["id"]: row | dict(change=None)
        for row in run_reference_query(data_dir, "stored_odds")
    }
    latest_by_id = {
        row["id"]: row
        for row in sorted(extract_odds(data_dir, **pages), key=link_recency_key)
    }
    for id_, row in latest_by_id.items():
        inserted_at = table[id_]["inserted_at"] if id_ in table else run_time
        change = "updated" if id_ in table else "inserted"
        table[id_] = row | dict(
            inserted_at=inserted_at, updated_at=run_time, change=change
        )
    return list(table.values())


def run_league_odds(data_dir):
    def in_league(row):
        return row["competition"] == "openshires"

    for row in filter(in_league, load_odds(data_dir, wanted=in_league)):
        yield row | dict(inserted_at=PUBLISHED_AT)


def run_leagues_side_by_side(data_dir):
    leagues, batches, served = read_rows(data_dir, "leagues"), [], {}
    table = {row["id"]: row for row in run_reference_query(data_dir, "stored_odds")}

    def make_league_filter(league):
        return lambda row: row["competition"] == league["competition"]

    for league in leagues:
        records = sorted(
            extract_odds(data_dir, wanted=make_league_filter(league)),
            key=link_recency_key,
        )
        batches.append({row["id"] for row in records})
        for row in records:
            inserted_at = table.get(row["id"], {}).get("inserted_at", RUN_TIME)
            table[row["id"]] = row | dict(inserted_at=inserted_at, updated_at=RUN_TIME)
        served |= {
            row["id"]: row for row in filter(make_league_filter(league), table.values())
        }

    load_counts = Counter(id_ for batch in batches for id_ in batch)
    for league, batch in zip(leagues, batches):
        stored_rows, served_rows = (
            [
                row
                for row in filter(make_league_filter(league), rows.values())
                if load_counts[row["id"]] < 2
            ]
            for rows in (table, served)
        )
        yield league | dict(
            loaded=len(batch),
            contested=sum(load_counts[id_] > 1 for id_ in batch),
            published=sum(served[id_]["updated_at"] == RUN_TIME for id_ in batch),
            stored_rows=len(stored_rows),
            new_rows=sum(row["inserted_at"] == RUN_TIME for row in stored_rows),
            served_rows=len(served_rows),
            goals=sum(row[name] or 0 for row in served_rows for name in SCORES),
        )


def replay_quarantined_payloads(data_dir):
    table = {row["id"]: row for row in load_odds(data_dir)}
    records = sorted(
        extract_odds(data_dir, second_secret=NEXT_SECRET), key=link_recency_key
    )
    for id_, row in {row["id"]: row for row in records}.items():
        existing = table.get(id_, {"inserted_at": REPLAYED_AT})
        if any(row[name] != existing.get(name) for name in RECORD_COLUMNS):
            table[id_] = row | dict(
                inserted_at=existing["inserted_at"], updated_at=REPLAYED_AT
            )
    return table.values()


def backfill_archive_odds(data_dir):
    def is_archive(page):
        return page["url"].endswith("/{competition}-{season}/results/".format(**page))

    links = group_rows(filter(is_archive, collect_match_links(data_dir)), season_key)
    stored = group_rows(load_odds(data_dir, wanted=is_archive), season_key)
    for key, pages in group_rows(
        filter(is_archive, _read_pages(data_dir)), season_key
    ).items():
        change_counts = Counter(row["change"] for row in stored[key])
        yield pages[0] | dict(
            pages=len(pages),
            urls=len({link["match_url"] for link in links[key]}),
            inserted=change_counts["inserted"],
            updated=change_counts["updated"],
            stored_rows=len(stored[key]),
        )


def _cast_scores_to_text(odds):
    return [row | {name: as_text(row[name]) for name in SCORES} for row in odds]


def _served_totals(data_dir, fixtures, odds, run_time, served_keys):
    base_tables = [
        ("fixtures", fixtures, "league", GOALS, itemgetter(*FIXTURE_KEY)),
        ("historical_odds", odds, "competition", SCORES, itemgetter("id")),
    ]
    for name, table, group_column, goal_columns, key in base_tables:
        for competition, rows in group_rows(table, itemgetter(group_column)).items():
            yield dict(
                table_name=name,
                competition=competition,
                row_count=len(rows),
                added=sum(key(row) not in served_keys for row in rows),
                touched=sum(row["updated_at"] == run_time for row in rows),
                total=sum(row[column] or 0 for row in rows for column in goal_columns),
            )
        served_keys.update(map(key, table))
    tables = dict(fixtures=fixtures, historical_odds=_cast_scores_to_text(odds))
    cells = run_reference_query(data_dir, "fact_cells", **tables)
    for rows in group_rows(cells, itemgetter("table_name", "competition")).values():
        yield rows[0] | dict(
            row_count=len({tuple(row["row_key"]) for row in rows}),
            added=None,
            touched=None,
            total=sum(row["cell"] or 0 for row in rows),
        )


def _nan_to_none(value):
    return value if value == value else None


def odds_capture_funnel(data_dir, **options):
    matches = {
        match["match_url"]: match
        for match in classify_odds_records(data_dir, **options)
    }
    links = group_rows(collect_match_links(data_dir), season_key)
    for key, pages in group_rows(_read_pages(data_dir), season_key).items():
        linked = [matches[url] for url in {link["match_url"] for link in links[key]}]
        statuses = Counter(match["status"] for match in linked)
        yield pages[0] | dict(
            pages=len(pages),
            empty_pages=len(pages) - len({link["listing_id"] for link in links[key]}),
            links=len(links[key]),
            urls=len(linked),
            with_documents=sum(
                None not in (m["odds_doc"], m["score_doc"]) for m in linked
            ),
            **{
                name: statuses[name]
                for name in ("complete", "no_score", "sentinel", "dropped")
            },
        )


@cache
def all_bookmaker_prices(data_dir):
    bookie_names = {
        row["bookie_id"]: row["bookie"] for row in read_rows(data_dir, "bookmakers")
    }
    quotes = {}
    for url, documents in _get_latest_documents(data_dir).items():
        for key, columns in (("openingOdd", OPENING), ("odds", CLOSING)):
            entries = _get_json_value_or_none(
                documents.get("odds_doc"), *MARKET_PATH, key
            )
            for id_, entry in entries.items() if isinstance(entries, dict) else ():
                empty_quote = dict(
                    dict.fromkeys(PRICES),
                    match_url=url,
                    bookie_id=id_,
                    bookie=bookie_names.get(id_),
                )
                quote = quotes.setdefault((url, id_), empty_quote)
                if isinstance(entry, dict):
                    quote |= {
                        name: price(entry.get(k)) for name, k in zip(columns, "012")
                    }
    return list(quotes.values())


def _usable(quotes, columns):
    return [
        quote for quote in quotes if all((quote[name] or 0) > 1 for name in columns)
    ]


def _group_by_url(rows):
    return group_rows(rows, itemgetter("match_url"))


def best_prices(data_dir):
    for url, quotes in _group_by_url(
        _usable(all_bookmaker_prices(data_dir), CLOSING)
    ).items():
        row = dict(match_url=url, quotes=len(quotes), book_sum=0.0)
        for outcome, column in zip(OUTCOMES, CLOSING):
            best = max(
                sorted(quotes, key=itemgetter("bookie_id")), key=itemgetter(column)
            )
            row |= {
                f"best_{outcome}": best[column],
                f"{outcome}_bookie_id": best["bookie_id"],
            }
            row["book_sum"] += 1 / best[column]
        yield row | dict(arbitrage=row["book_sum"] < 0.9999)


def bookmaker_margins(data_dir):
    for snapshot, columns in SNAPSHOTS.items():
        books = [
            quote | dict(total=sum(1 / quote[name] for name in columns))
            for quote in _usable(all_bookmaker_prices(data_dir), columns)
        ]
        mean_by_url = {
            url: fmean(b["total"] for b in group)
            for url, group in _group_by_url(books).items()
        }
        for bookie_rows in group_rows(books, itemgetter("bookie_id")).values():
            yield bookie_rows[0] | dict(
                snapshot=snapshot,
                quotes=len(bookie_rows),
                mean_book_sum=fmean(book["total"] for book in bookie_rows),
                median_book_sum=median(book["total"] for book in bookie_rows),
                relative_cost=fmean(
                    book["total"] / mean_by_url[book["match_url"]]
                    for book in bookie_rows
                ),
            )


def consensus_surprises(data_dir):
    for url, quotes in _group_by_url(all_bookmaker_prices(data_dir)).items():
        document = _get_latest_documents(data_dir)[url].get("score_doc")
        home, away = (
            score(_get_json_value_or_none(document, "d", key))
            for key in ("homeResult", "awayResult")
        )
        if None in (home, away):
            continue
        index = 0 if home > away else 1 if home == away else 2
        prices = {
            q["bookie_id"]: q[OPENING[index]] for q in _usable(quotes, [OPENING[index]])
        }
        surprise_count = sum(value >= 4 for value in prices.values())
        if prices:
            yield dict(
                match_url=url,
                outcome=OUTCOMES[index],
                quotes=len(prices),
                surprised=surprise_count,
                median_price=median(prices.values()),
                consensus=surprise_count > len(prices) / 2,
                surprise_at_16=prices["16"] >= 4 if "16" in prices else None,
            )


def stream_extract_odds(data_dir):
    return extract_odds(data_dir)


def stream_decode_health(data_dir):
    feed_payloads = [
        row for row in decode_payloads(data_dir) if ".dat" in row["response_url"]
    ]
    payloads_by_hour = group_rows(
        feed_payloads,
        lambda row: row["captured_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in payloads_by_hour.items():
        failures = sum(not row["decoded"] for row in rows)
        yield dict(
            hour_start=hour,
            responses=len(rows),
            failures=failures,
            failure_rate=failures / len(rows),
            alert=failures >= max(5, len(rows) / 5),
        )


def stream_uncaptured_links(data_dir):
    payloads_by_url = _group_by_url(_read_payloads(data_dir))
    links = group_rows(
        collect_match_links(data_dir), itemgetter("listing_id", "match_url")
    )
    for link, *_ in links.values():
        kinds = {
            _payload_kind(payload)
            for payload in payloads_by_url[link["match_url"]]
            if timedelta()
            <= payload["captured_at"] - link["fetched_at"]
            <= timedelta(hours=1)
        }
        if not kinds >= {"odds", "score"}:
            yield link | dict(has_odds="odds" in kinds, has_score="score" in kinds)
