"""Deployment configuration for the odds site, and analysis thresholds."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date

# PBKDF2-HMAC-SHA256 parameters for deriving the AES-256 key from the site's secret.
KEY_ITERATIONS = 1000
KEY_BYTES = 32


@dataclass(frozen=True)
class Secret:
    """The password and salt that the odds site uses to encrypt its responses.

    Scheduled backfills only use the secret for dates on or after ``known_from``.
    """

    password: str = field(repr=False)
    salt: str = field(repr=False)
    known_from: date = date.min

    def key(self) -> bytes:
        """Derive the AES key. Jobs call this once rather than per payload."""
        return hashlib.pbkdf2_hmac(
            "sha256",
            self.password.encode(),
            self.salt.encode(),
            KEY_ITERATIONS,
            KEY_BYTES,
        )


# A single secret, or a keyring whose secrets are tried in order on each payload.
Secrets = Secret | Sequence[Secret]


def distinct_secrets(secrets: Secrets) -> tuple[Secret, ...]:
    """Deduplicate secrets, preserving their order."""
    return (secrets,) if isinstance(secrets, Secret) else tuple(dict.fromkeys(secrets))


@dataclass(frozen=True)
class Bookmaker:
    """A bookmaker's id in odds documents and the name stored with its prices."""

    id: str
    name: str


@dataclass(frozen=True)
class OddsSite:
    """The odds site's base URL, its decryption secrets and the bookmaker to load prices for."""

    base_url: str
    secret: Secrets
    bookmaker: Bookmaker

    def with_secrets(self, extra_secrets: Secrets) -> "OddsSite":
        """Return a copy with additional secrets, which are tried after the existing ones."""
        return replace(
            self,
            secret=distinct_secrets(
                [*distinct_secrets(self.secret), *distinct_secrets(extra_secrets)]
            ),
        )

    def as_of(self, day: date) -> "OddsSite":
        """Return a copy with only the secrets known as of ``day``."""
        known_secrets = (
            secret
            for secret in distinct_secrets(self.secret)
            if secret.known_from <= day
        )
        return replace(self, secret=tuple(known_secrets))


@dataclass(frozen=True)
class Rules:
    """Thresholds for classifying surprises and clear favourites. Both are inclusive."""

    surprise_price: float = 4.0
    favourite_gap: float = 0.5
    matches_per_round: int = 10


DEFAULT_RULES = Rules()
