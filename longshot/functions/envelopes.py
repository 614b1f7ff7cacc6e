"""Payload decoding: base64, AES-CBC and UTF-8. Each step returns null for undecodable input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.checks import null_if_invalid

# Well-formed UTF-8 byte sequences (Unicode standard, table 3-7), one byte per character.
_WELL_FORMED_UTF8 = "|".join(
    [
        r"[\x00-\x7F]+",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"[\xEE-\xEF][\x80-\xBF]{2}",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)


def from_base64(text: Column) -> Column:
    """Decode base64 text, ignoring non-base64 characters and missing padding."""
    sanitized = F.regexp_replace(text, "[^A-Za-z0-9+/]+", "")
    base64_format = F.lit("base64")
    return F.coalesce(
        F.try_to_binary(text, base64_format), F.try_to_binary(sanitized, base64_format)
    )


def from_padded_base64(text: Column) -> Column:
    """Like ``from_base64``, but return null if required '=' padding is missing."""
    sanitized = F.regexp_replace(text, "[^A-Za-z0-9+/=]+", "")

    def is_padded(data: Column) -> Column:
        padding = F.repeat(F.lit("="), F.pmod(-F.octet_length(data), 3))
        return text.endswith(padding) | sanitized.endswith(padding)

    return null_if_invalid(from_base64(text), is_padded)


def parse_iv(iv_hex: Column) -> Column:
    """Parse a 16-byte initialization vector; null unless the input is exactly 32 hex digits."""
    return F.when(iv_hex.rlike(r"^[0-9A-Fa-f]{32}\z"), F.unhex(iv_hex))


def decrypt(ciphertext: Column, iv: Column, keys: Sequence[bytes]) -> Column:
    """Decrypt AES-CBC ciphertext and strip PKCS7 padding; null if no key yields valid padding.

    Keys are tried in order until one yields valid UTF-8, because a wrong key produces valid
    padding for one message in 256. If the first key succeeds, only one decryption runs.
    """
    if not keys:
        raise ValueError("there is no secret to open payloads with")
    # Reject empty ciphertext: it has no padding, but Spark would decrypt it to empty plaintext.
    message = F.when(F.octet_length(ciphertext) > 0, F.concat(iv, ciphertext))

    def try_decrypt(key: Column) -> Column:
        return F.try_aes_decrypt(message, key, F.lit("CBC"), F.lit("PKCS"))

    def retry_with_key(plaintext: Column, key: Column) -> Column:
        is_utf8 = F.is_valid_utf8(plaintext.cast("string"))
        return F.when(is_utf8, plaintext).otherwise(
            F.coalesce(try_decrypt(key), plaintext)
        )

    first_key, *fallback_keys = map(F.lit, keys)
    return (
        F.aggregate(F.array(*fallback_keys), try_decrypt(first_key), retry_with_key)
        if fallback_keys
        else try_decrypt(first_key)
    )


def decode_utf8_strict(data: Column) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def salvaged_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes. Any U+FFFD in the input is preserved."""
    sanitized = F.regexp_replace(
        F.decode(data, "ISO-8859-1"), f"(?s)({_WELL_FORMED_UTF8})|.", "$1"
    )
    return F.coalesce(
        decode_utf8_strict(data), F.encode(sanitized, "ISO-8859-1").cast("string")
    )
