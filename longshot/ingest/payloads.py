"""Decrypt captured payloads and select the latest documents for each match.

A body is ``base64(base64(ciphertext) + ":" + hex(iv))``, encrypted with AES-256-CBC. Every
``secret`` parameter also accepts a list; each body is decrypted with the first secret that works.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.envelopes import (
    decrypt,
    from_base64,
    from_padded_base64,
    parse_iv,
    salvaged_utf8,
    decode_utf8_strict,
)
from longshot.functions.urls import ODDS, SCORE, document_kind, is_feed
from longshot.operators.reshape import with_computed
from longshot.settings import Secrets, distinct_secrets

DOCUMENT_COLUMNS = ("odds_seq", "score_seq", "odds_doc", "score_doc")


def _unwrap_envelopes(
    payloads: DataFrame, secret: Secrets, decode_base64: Callable[[Column], Column]
) -> DataFrame:
    """Decrypt each body, adding ``pieces``, ``ciphertext``, ``vector`` (the IV) and ``message``."""
    parts = F.col("pieces")
    keys = [candidate.key() for candidate in distinct_secrets(secret)]
    return (
        payloads.withColumn(
            "pieces", F.split(decode_utf8_strict(decode_base64(F.col("body"))), ":", 2)
        )
        .withColumns(
            {
                "ciphertext": decode_base64(F.get(parts, 0)),
                "vector": parse_iv(F.get(parts, 1)),
            }
        )
        .withColumn("message", decrypt(F.col("ciphertext"), F.col("vector"), keys))
    )


def decode(payloads: DataFrame, secret: Secrets) -> DataFrame:
    """Decode each body into ``plaintext``. On failure it is null and ``reason`` holds the error."""
    reason = (
        F.when(F.isnull("body") | (F.col("body") == ""), "empty_body")
        .when(F.isnull(F.get("pieces", 1)), "bad_envelope")
        .when(F.isnull("vector"), "bad_vector")
        .when(F.isnull("ciphertext"), "bad_ciphertext")
        .when(F.isnull("message"), "decryption_failed")
        .when(F.isnull("text"), "not_utf8")
    )
    decrypted = _unwrap_envelopes(payloads, secret, from_base64)
    decrypted = decrypted.withColumn("text", decode_utf8_strict(F.col("message")))
    decoded = with_computed(decrypted, plaintext=F.col("text"), reason=reason)
    return decoded.select(*payloads.columns, "plaintext", "reason")


def decode_leniently(payloads: DataFrame, secret: Secrets) -> DataFrame:
    """Add ``plaintext`` with invalid UTF-8 dropped. On failure it is empty rather than null.

    Unlike ``decode``, this does not tolerate missing base64 padding.
    """
    plaintext = F.coalesce(salvaged_utf8(F.col("message")), F.lit(""))
    decrypted = _unwrap_envelopes(payloads, secret, from_padded_base64)
    return decrypted.select(*payloads.columns, plaintext.alias("plaintext"))


def route_feeds(payloads: DataFrame) -> DataFrame:
    """Filter payloads to data feeds and add their document ``kind``, or null if unknown."""
    response_url = F.col("response_url")
    return payloads.where(is_feed(response_url)).withColumn(
        "kind", document_kind(response_url)
    )


def documents(payloads: DataFrame, secret: Secrets, kinds=(ODDS, SCORE)) -> DataFrame:
    """Return successfully decoded payloads of the given kinds, with their ``plaintext``."""
    feeds = route_feeds(payloads).where(F.col("kind").isin(*kinds))
    decoded = decode(feeds, secret).where(F.isnull("reason"))
    return decoded.select("match_url", "seq", "kind", "plaintext")


def latest_document_aggregates() -> list[Column]:
    """Build the ``DOCUMENT_COLUMNS`` aggregates, selecting the latest decoded payload per kind."""
    seq_by_kind = {
        kind: F.when((F.col("kind") == kind) & F.isnotnull("plaintext"), F.col("seq"))
        for kind in (ODDS, SCORE)
    }
    return [
        *(F.max(seq).alias(f"{kind}_seq") for kind, seq in seq_by_kind.items()),
        *(
            F.max_by("plaintext", seq).alias(f"{kind}_doc")
            for kind, seq in seq_by_kind.items()
        ),
    ]


def get_latest_documents(
    payloads: DataFrame, secret: Secrets, kinds=(ODDS, SCORE)
) -> DataFrame:
    """Return the latest document of each kind per match URL, ignoring undecodable payloads."""
    return (
        documents(payloads, secret, kinds)
        .groupBy("match_url")
        .agg(*latest_document_aggregates())
    )


def extract_documents_and_failures(payloads: DataFrame, secret: Secrets) -> DataFrame:
    """Extract the latest documents and the undecodable feeds in a single pass over the bodies.

    Materialize the result, then split it with ``select_documents`` and ``select_failures``.
    """
    failed = F.isnotnull("reason")
    failure = F.when(failed, F.struct("response_url", "captured_at", "reason", "body"))
    return (
        decode(route_feeds(payloads), secret)
        .groupBy("match_url", F.when(failed, F.col("seq")).alias("failed_seq"))
        .agg(*latest_document_aggregates(), F.any_value(failure).alias("failure"))
    )


def select_documents(decode_results: DataFrame) -> DataFrame:
    """Select the latest documents for each match URL."""
    return decode_results.where(F.isnull("failed_seq")).select(
        "match_url", *DOCUMENT_COLUMNS
    )


def select_failures(decode_results: DataFrame) -> DataFrame:
    """Select one row per undecodable feed, with its failure reason and body."""
    failures = decode_results.where(F.isnotnull("failed_seq"))
    return failures.select(F.col("failed_seq").alias("seq"), "match_url", "failure.*")
