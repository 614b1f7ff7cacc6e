"""Helpers for selecting operator input from documents and joining findings back to them.

Operators select only the columns they need, which avoids column name collisions. Findings are
keyed by ``doc_id`` and a ``digest`` of the selected content, so rows with a shared or null ID are
still evaluated on their own text, and duplicate rows get the same result.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.session import materialize_iteration

DOCUMENT_KEY = ("doc_id", "digest")

# Broadcast findings with up to this many 8-byte values to avoid shuffling the texts.
MAX_BROADCAST_NUMBERS = 2_000_000


def temp_column_name(prefix: str) -> str:
    """Generate a unique name for a temporary column."""
    return f"{prefix}_{uuid.uuid4().hex}"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def _document_key_columns(extra_cols: Sequence[str]) -> list[Column]:
    digest = F.xxhash64(*(F.col(name).cast("string") for name in ("text", *extra_cols)))
    return [F.col("doc_id").cast("long"), digest]


def select_keyed_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text``, plus ``extra_cols`` cast to strings."""
    string_cols = (F.col(name).cast("string") for name in extra_cols)
    return docs.select(
        *_document_key_columns(extra_cols), valid_utf8_text(), *string_cols
    ).toDF(*DOCUMENT_KEY, "text", *extra_cols)


def _join(
    docs: DataFrame,
    findings: DataFrame,
    struct_col: str,
    n_values: int,
    how: str,
    extra_cols: Sequence[str],
) -> DataFrame:
    packed = findings.select(F.struct(*findings.columns).alias(struct_col))
    packed = packed.hint("broadcast" if n_values <= MAX_BROADCAST_NUMBERS else "merge")
    doc_id, digest = _document_key_columns(extra_cols)
    join_condition = doc_id.eqNullSafe(F.col(struct_col)["doc_id"]) & (
        digest == F.col(struct_col)["digest"]
    )
    return docs.join(packed, join_condition, how)


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document key, preserving all columns."""
    rejected = materialize_iteration(rejected.select(*DOCUMENT_KEY).distinct())
    n_values = len(DOCUMENT_KEY) * rejected.count()
    return _join(
        docs, rejected, temp_column_name("rejected"), n_values, "anti", extra_cols
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, struct_col: str, n_values: int
) -> DataFrame:
    """Left-join ``findings`` to ``docs`` as a struct column named ``struct_col``.

    ``n_values`` is the total number of values in ``findings`` and determines the join strategy.
    """
    return _join(docs, findings, struct_col, n_values, "left", ())
