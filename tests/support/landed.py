"""Builders for test pages, payloads and feed responses. The data and the secret are synthetic."""

import base64
import json
from datetime import datetime

from pyspark.sql import SparkSession

from longshot.defaults import SITE

AES_IV = bytes(range(16))
FETCHED_AT = datetime(2026, 2, 2, 12)
FEED_URLS = {
    "odds": "https://odds.example/feed/match-event/1.dat",
    "score": "https://odds.example/feed/postmatch-score/1.dat",
}


def aes_cbc(data, vector, encrypt, key=SITE.secret.key()):
    """Encrypt or decrypt block-aligned data with the JVM's AES-CBC cipher, without padding."""
    crypto = SparkSession.active()._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
    spec = crypto.spec
    cipher.init(
        1 if encrypt else 2,
        spec.SecretKeySpec(key, "AES"),
        spec.IvParameterSpec(vector),
    )
    return bytes(cipher.doFinal(data))


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def ciphertext(plaintext, **key):
    data = plaintext.encode() if isinstance(plaintext, str) else plaintext
    pad_length = 16 - len(data) % 16
    return b64(
        aes_cbc(data + bytes([pad_length]) * pad_length, AES_IV, encrypt=True, **key)
    )


def encrypt_envelope(plaintext, **key):
    return b64(f"{ciphertext(plaintext, **key)}:{AES_IV.hex()}")


def market(opening=(4.0, 3.5, 1.75), closing=(3.75, 3.5, 2.0), bookie_id="16"):
    return {
        "odds": {bookie_id: dict(zip("012", closing))},
        "openingOdd": {bookie_id: dict(zip("012", opening))},
        "changeTime": {bookie_id: {"0": 1755284100}},
        "openingChangeTime": {bookie_id: {"0": 1754679600}},
    }


def odds_document(market_data):
    return {"d": {"oddsdata": {"back": {"E-1-2-0-0-0": market_data}}}}


def score_document(home="2", away="1"):
    return {"d": {"homeResult": home, "awayResult": away}}


def href(id_):
    return f"/football/england/premier-league/alpha-beta-{id_}/"


def payload(seq, id_, kind, document, **overrides):
    return {
        "seq": seq,
        "match_url": SITE.base_url + href(id_),
        "response_url": FEED_URLS[kind],
        "captured_at": FETCHED_AT,
        "body": encrypt_envelope(
            document if isinstance(document, str) else json.dumps(document)
        ),
        **overrides,
    }


def block(id_, home="Alpha", away="Beta"):
    anchors = (
        f'<a href="{href(id_)}">19:00</a><a title="{home}">H</a><a title="{away}">A</a>'
    )
    return f'<div class="row hover:bg-[#f9e9cc]">{anchors}</div>'


def page(listing_id, html, **overrides):
    return {
        "listing_id": listing_id,
        "competition": "premier-league",
        "season": "2025-2026",
        "url": "https://odds.example/football/england/premier-league/",
        "page_no": 1,
        "fetched_at": FETCHED_AT,
        "html": html,
        **overrides,
    }


def feed_element(
    home, away, round_="Regular Season - 1", timestamp=1755284400, goals=(None, None)
):
    return {
        "fixture": {"timestamp": timestamp},
        "league": {"round": round_},
        "teams": {"home": {"name": home}, "away": {"name": away}},
        "goals": dict(zip(("home", "away"), goals)),
    }


def response(response_id, elements, **overrides):
    return {
        "response_id": response_id,
        "league": "EPL",
        "year": 2025,
        "fetched_at": FETCHED_AT,
        "http_status": 200,
        "body": json.dumps({"response": elements}),
        **overrides,
    }
