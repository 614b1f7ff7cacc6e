"""Generate a small dataset consisting mostly of edge cases.

Values are sampled from short lists, so ties, duplicate keys and hot keys are common. All data is
synthetic, including the deliberately corrupted pages, response bodies and documents.
"""

import json
from datetime import datetime, timedelta
from random import Random

from longshot.defaults import SITE
from longshot.schemas import FIXTURE_KEY
from longshot.settings import Secret
from tests.support import landed
from tests.support.tables import batch_record, fixture, odds

NAN, INF = float("nan"), float("inf")
HOT_CLUB = "Alpha"
CLUBS = [HOT_CLUB] * 6 + [
    "Beta",
    "beta",
    "Beta ",
    "FC Beta",
    "Gämma City",
    "Gamma City",
    "",
    "Ω😀",
]
LEAGUES = {
    "EPL": "premier-league",
    "epl": "premier-league",
    "OpenShires": "openshires",
    "C": "c",
}
SEASONS = ["2025-2026"] * 3 + ["2024-2025"] * 3 + ["2023-2024", "a.b `c`"]
LABELS = [
    f"Regular Season - {token}"
    for token in (1, 2, 3, 10, "01", " +2 ", 0, -1, "2.0", "\t4")
]
LABELS += [
    "Group A - 1",
    "Group B - 1",
    "Group B - 2 - x",
    "Final",
    "Cup - 99999999999",
    "",
    " - 5",
]
PRICES = [1.25, 1.6, 2.0, 2.1, 2.5, 3.5, 3.99, 4.0, 4.0, 6.0, 21.0] * 4
PRICES += [None, NAN, INF, -INF, 0.0, -0.0, 1.0, -2.0, 350.0]
SCORES = ["0", "1", "1", "2", "3", "10"] * 5
SCORES += [
    None,
    "",
    "2.0",
    " 1 ",
    "+3",
    "-1",
    "1.5",
    "1e1",
    "1d",
    "NaN",
    "2147483648",
    "1\n",
]
PRICE_TEXTS = [str(price) for price in PRICES] + [
    None,
    "",
    " ",
    "5/2",
    "2,50",
    ".5",
    "3e0",
    "1e39",
]
GOALS = [0, 1, 1, 2, 3] * 3 + [None, None, -1, 2**31 - 1]
IDS = (
    ["hot"] * 12
    + [f"m{number}" for number in range(25)]
    + [f"n{number}" for number in range(9)]
)
INVALID_JSON_VALUES = [
    None,
    [],
    [1, 2],
    {},
    "x",
    "2.5",
    " 7 ",
    True,
    2.0,
    1.5,
    -3,
    1755284100000,
    2**31,
]
# In the test session's time zone (New York), clocks skip from 02:00 to 03:00 on this day.
DST_GAP_START = datetime(2026, 3, 8, 2)
OFFSETS = [
    0,
    0,
    1e-6,
    29,
    30,
    30.000001,
    60,
    61,
    1800,
    3599.999999,
    3600,
    3600.000001,
    -1,
    -86400,
]


def tables(seed):
    rng = Random(seed)
    return {
        "leagues": [
            {
                "league_key": key,
                "league": league,
                "competition": LEAGUES[league],
                "country": "x y",
            }
            for key, league in (
                ("epl", "EPL"),
                ("again", "EPL"),
                ("openshires", "OpenShires"),
            )
        ],
        "bookmakers": [
            {"bookie_id": "16", "bookie": "book-a"},
            {"bookie_id": "3", "bookie": "b"},
        ],
        "team_aliases": [
            {"alias": alias, "team": team}
            for alias, team in (
                ("FC Beta", "beta"),
                ("beta", "Beta"),
                ("Beta ", "Beta"),
            )
        ],
        "fixtures": _random_fixtures(rng),
        "historical_odds": [_random_odds(rng, f"m{number}") for number in range(400)],
        "odds_batches": _simulate_delivery(
            rng, [_random_batch_record(rng, seq) for seq in range(300)]
        ),
        "fixture_responses": _simulate_delivery(
            rng, [_random_response(rng, id_) for id_ in range(60)]
        ),
        "listing_pages": _simulate_delivery(
            rng, [_random_page(rng, id_) for id_ in range(50)]
        ),
        "payloads": _simulate_delivery(
            rng, [_random_payload(rng, seq) for seq in range(900)]
        ),
    }


def _simulate_delivery(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[3]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return DST_GAP_START + timedelta(seconds=rng.choice(OFFSETS))


def _random_day(rng):
    days = rng.choice([-300, -200, -140, -130, -20, -8, -7, -4, -3, -1, 0, 1, 2, 4, 7])
    return DST_GAP_START + timedelta(days=days, hours=rng.choice([0, 0, 12]))


def _random_fixtures(rng):
    rows = [
        fixture(
            *rng.choices(CLUBS, k=2),
            rng.choice(LABELS),
            rng.choices(GOALS, k=2),
            league=rng.choice(list(LEAGUES)),
            season=rng.choice(SEASONS),
            date=_random_day(rng),
            inserted_at=_random_day(rng),
            updated_at=_random_timestamp(rng),
        )
        for _ in range(350)
    ]
    rows += [
        fixture(f"Chain {n}", f"Chain {n + 1}", goals=(n % 3, 1)) for n in range(40)
    ]
    rows += [
        fixture("Alone", "Alone", "Final", league="Cup"),
        fixture("GAMMA-CITY FC", "Al", 1),
    ]
    return list(
        {tuple(row[name] for name in FIXTURE_KEY): row for row in rows}.values()
    )


def _random_match(rng):
    timestamps = [_random_day(rng)] * 8 + [None, datetime(1899, 1, 1)]
    return {
        "home": rng.choice(CLUBS + [None, "Stranger"]),
        "away": rng.choice(CLUBS + [None, "Chain 1", "Stranger"]),
        "score": rng.choices(SCORES, k=2),
        "competition": rng.choice(list(LEAGUES.values())),
        "season": rng.choice(SEASONS),
        "opening_time": rng.choice(timestamps + [datetime(1899, 1, 1)] * 2),
        "closing_time": rng.choice(timestamps),
    }


def _random_odds(rng, id_):
    prices, closing = (rng.choices(PRICES, k=3) for _ in range(2))
    return odds(
        id_,
        prices=prices,
        closing=closing,
        updated_at=_random_day(rng),
        **_random_match(rng),
    )


def _random_batch_record(rng, seq):
    prices = rng.choices(PRICE_TEXTS, k=3)
    closing = rng.choice([("1.8", "3.15", "3.6"), rng.choices(PRICE_TEXTS, k=3)])
    match = _random_match(rng) | rng.choice([{}, {"score": (None, None)}])
    id_ = rng.choice(IDS + [None, "", " ", "M1"])
    return batch_record(
        seq, _random_day(rng), id_, prices=prices, closing=closing, **match
    )


def _corrupt_json_value(rng, value, probability):
    """Recursively drop keys and inject invalid values, each with the given probability."""
    if rng.random() < probability:
        return rng.choice(INVALID_JSON_VALUES)
    if not isinstance(value, dict):
        return value
    retained_keys = (key for key in value if rng.random() >= probability)
    return {
        key: _corrupt_json_value(rng, value[key], probability) for key in retained_keys
    }


def _random_json_text(rng, value):
    text = json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 40 + [f" {text}\n", text[:-2], text + "x", text * 2, "", "<p>"]
    )


def _random_response(rng, response_id):
    epoch_seconds = [
        1772935200,
        1772935200,
        1772938800,
        0,
        -1,
        253402300799,
        253402300800,
        -62135596800,
    ]
    elements = [
        landed.feed_element(
            *rng.choices(CLUBS, k=2),
            rng.choice(LABELS[:4]),
            rng.choice(epoch_seconds[:3] * 4 + epoch_seconds),
            rng.choice([(None, None), (1, 0), rng.choices(GOALS, k=2)]),
        )
        for _ in range(rng.choice([0, 3, 20]))
    ]
    body = _corrupt_json_value(
        rng, {"response": [_corrupt_json_value(rng, e, 0.02) for e in elements]}, 0.04
    )
    return landed.response(
        response_id,
        [],
        body=rng.choice([_random_json_text(rng, body)] * 20 + [None]),
        league=rng.choice(list(LEAGUES)),
        year=rng.choice([2025, 2025, 2024, 1999]),
        fetched_at=_random_timestamp(rng),
        http_status=rng.choice([200] * 15 + [None, 503]),
    )


def _random_match_id(rng):
    return rng.choice(
        IDS + [f"p{number}" for number in range(50)] + ["", "x/#over-under"]
    )


def _random_page(rng, listing_id):
    def random_block():
        base_html = landed.block(
            _random_match_id(rng), *rng.choices(CLUBS + ["A &amp; B&#39;s"], k=2)
        )
        return rng.choice(
            [base_html] * 12
            + [
                base_html.replace("alpha-beta", "other-pair"),
                base_html.replace('"', "'").replace(
                    "<a href", "<A data-tip='1 > 2'\nHREF"
                ),
                base_html.replace("<a href", "<a class=star></a><a href"),
                base_html.replace("row hover", "row group-hover"),
                base_html.removesuffix("</div>"),
                f'<p class="hover:bg-[#f9e9cc]"><br>{base_html}</p>',
                f"<!-- {base_html} -->",
                f"<script>'{base_html}'</script>",
                '<img class="hover:bg-[#f9e9cc]"></b>',
            ]
        )

    page_numbers = rng.sample(["2", "03", "0", "x", "12345", " 9", "٩"], 2)
    pagination = "".join(
        f'<a class="pagination-link on" data-number="{n}">{n}</a>' for n in page_numbers
    )
    html = f"<main>{''.join(random_block() for _ in range(rng.choice([0, 3, 12])))}</main>{pagination}"
    competition = rng.choice(list(LEAGUES.values()))
    season = rng.choice(SEASONS)
    url_suffix = rng.choice(
        ["/", "/results/", f"-{season}/results/", "-2024-2025/results/"]
    )
    return landed.page(
        listing_id,
        rng.choice([html] * 10 + [None, "", html[: len(html) // 2]]),
        competition=competition,
        season=season,
        url=f"{SITE.base_url}/football/x y/{competition}{url_suffix}",
        page_no=rng.choice([1, 1, 2, 3]),
        fetched_at=_random_timestamp(rng),
    )


def _random_payload(rng, seq):
    feed_type = rng.choice(list(landed.FEED_URLS))
    if feed_type == "odds":
        prices = [price for price in PRICES if price is None or abs(price) < INF] + [
            "4.5",
            "5/2",
        ]
        quotes = [
            landed.market(rng.choices(prices, k=3), rng.choices(prices, k=3), bookie_id)
            for bookie_id in ("16", "3", "999")
        ]
        merged_quotes = {
            key: {k: v for q in quotes for k, v in q[key].items()} for key in quotes[0]
        }
        document = _corrupt_json_value(rng, landed.odds_document(merged_quotes), 0.012)
    else:
        score = landed.score_document(*rng.choices(SCORES + [0, 1, 2.0], k=2))
        document = _corrupt_json_value(
            rng, rng.choice([score] * 5 + [{"d": {"homeResult": 1}}]), 0.02
        )
    text = _random_json_text(rng, document)
    feed_url = landed.FEED_URLS[feed_type]
    url_variants = [feed_url] * 15 + [
        feed_url[:-4],
        feed_url.upper(),
        f"{feed_url}?postmatch-score",
        "/poll.dat",
    ]
    row = landed.payload(seq, _random_match_id(rng), feed_type, text)
    row |= {
        "response_url": rng.choice(url_variants),
        "captured_at": _random_timestamp(rng),
    }
    if rng.random() < 0.1:
        row["match_url"] = row["match_url"].replace("alpha-beta", "other-pair")
    if rng.random() < 0.25:
        row["body"] = _corrupt_envelope(rng, text)
    return row


def _corrupt_envelope(rng, text):
    ciphertext = landed.ciphertext(text)
    iv_hex = landed.AES_IV.hex()
    body = landed.b64(f"{ciphertext}:{iv_hex}")
    return rng.choice(
        [
            lambda: None,
            lambda: "",
            lambda: "<html>Blocked</html>",
            lambda: f" {body[:9]}\r\n*{body[9:]}\n",
            lambda: body.rstrip("="),
            lambda: body[: len(body) // 2],
            lambda: landed.b64(f"{ciphertext.rstrip('=')}:{iv_hex.upper()}"),
            lambda: landed.b64(f"{ciphertext[:5]} é{ciphertext[5:]}:{iv_hex}"),
            lambda: landed.b64(f"{ciphertext}:{iv_hex}:"),
            lambda: landed.b64(f"{ciphertext}:{iv_hex[2:]}"),
            lambda: landed.b64(f":{iv_hex}"),
            lambda: landed.encrypt_envelope(
                text.encode() + b"\xff\xef\xbf\xbd\xed\xa0\x80\xe2\x82"
            ),
            lambda: landed.encrypt_envelope(
                text, key=Secret("another", "secret").key()
            ),
        ]
    )()
