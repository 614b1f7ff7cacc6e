"""Redact personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

Masking an address is not enough if a name next to it is unique in the corpus. An entity ``c`` that
occurs in a fraction ``p(c)`` of the documents has information content ``-log p(c)``, of which a
term ``t`` discloses the pointwise mutual information (PMI) ``log(p(c, t) / (p(c) p(t)))``. If the
disclosed fraction reaches a threshold, the term is generalised to a prefix, or removed if the
prefix still discloses too much.

Entities are detected by the ``identifiers`` module. Counts cover all documents and are
pre-aggregated in each task. Only hashes are shuffled or stored, never the raw entities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_digest

from longshot.llm.arrays import Ragged, numbered
from longshot.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    temp_column_name,
    valid_utf8_text,
    with_findings,
)
from longshot.llm.identifiers import (
    PREFILTER_PATTERN,
    IdentifierFinder,
    Span,
    normalize_entity,
)
from longshot.llm.tasks import WorkerCache, map_blocks
from longshot.llm.texts import TermTokenizer, span_hashes
from longshot.operators.keyed import join_lookup
from longshot.operators.overlaps import Overlaps, overlaps
from longshot.operators.reshape import column_named
from longshot.session import materialize_iteration

GENERALISED, REMOVED = "generalised", "removed"
_PREFIX_LENGTH = 3
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class PrivacyRules:
    """Settings that control which entities and terms are redacted.

    A term is redacted if it discloses at least ``max_disclosure`` of an entity's information
    content. A term and an entity co-occur if they appear anywhere in the same document, and a
    single co-occurrence counts. ``names`` lists additional entities to protect, such as people or
    diagnoses.
    """

    max_disclosure: float = 0.9
    names: tuple[str, ...] = ()


class _DisclosureScores(NamedTuple):
    """Builds disclosure expressions from the names of document frequency columns."""

    n_documents: int
    max_disclosure: float

    def _information(self, entity_freq_col: str) -> Column:
        # Add one to the total so that an entity found in every document still has information.
        return F.log((self.n_documents + 1) / F.col(entity_freq_col))

    def discloses(
        self, joint_freq_col: str, entity_freq_col: str, form_freq_col: str
    ) -> Column:
        information = self._information(entity_freq_col)
        pmi = information + F.log(F.col(joint_freq_col) / F.col(form_freq_col))
        return pmi >= self.max_disclosure * information

    def reach(self, joint_freq_col: str, entity_freq_col: str) -> Column:
        """Return the log of the highest document frequency at which a term discloses the entity."""
        return F.log(joint_freq_col) + (1 - self.max_disclosure) * self._information(
            entity_freq_col
        )


class _TermForms(NamedTuple):
    """Start, prefix end and end offsets of terms, with hashes of the full terms and prefixes."""

    starts: np.ndarray
    cuts: np.ndarray
    ends: np.ndarray
    exact: Ragged
    general: Ragged


class _TextProcessor:
    """Worker-side term counting, entity detection and redaction."""

    def __init__(self, names: tuple[str, ...]):
        self._finder = IdentifierFinder(names)
        self._terms = TermTokenizer()

    def _forms(self, texts: pa.Array) -> _TermForms:
        folded, (starts, ends, offsets) = self._terms.locate(texts)
        prefix_ends = starts + np.minimum((ends - starts) // 2, _PREFIX_LENGTH)
        term_hashes, prefix_hashes = (
            span_hashes(folded.values, starts, stops) for stops in (ends, prefix_ends)
        )
        return _TermForms(
            starts,
            prefix_ends,
            ends,
            Ragged(term_hashes, offsets),
            Ragged(~prefix_hashes, offsets),
        )

    def _forms_outside(self, text: str, spans: list[Span]) -> tuple[np.ndarray, ...]:
        starts, prefix_ends, ends, term_hashes, prefix_hashes = self._forms(
            pa.array([text])
        )
        keep = np.ones(len(starts), bool)
        for span in spans:
            keep[
                ends.searchsorted(span.start, "right") : starts.searchsorted(span.end)
            ] = False
        return (
            starts[keep],
            prefix_ends[keep],
            ends[keep],
            term_hashes.values[keep],
            prefix_hashes.values[keep],
        )

    def document_counts(self, batch: pa.RecordBatch) -> dict:
        *_, term_hashes, prefix_hashes = self._forms(batch["text"])
        forms, form_ids = numbered(
            np.concatenate([term_hashes.values, prefix_hashes.values])
        )
        doc_form_pairs = np.sort(np.tile(term_hashes.owners, 2) << 32 | form_ids)
        deduplicated_ids = doc_form_pairs[
            np.diff(doc_form_pairs, prepend=-1) != 0
        ].astype(np.uint32)
        return {
            "form": forms,
            "with_form": np.bincount(deduplicated_ids, minlength=len(forms)),
        }

    def mentions(self, batch: pa.RecordBatch) -> dict:
        entities_by_row = {}
        for i, text in enumerate(batch["text"].to_pylist()):
            if spans := self._finder.find(text):
                entities_by_row[i] = {
                    xxh64_digest(normalize_entity(text, span).encode())
                    for span in spans
                }
        matched = batch.take(pa.array(list(entities_by_row), pa.int64()))
        *_, term_hashes, prefix_hashes = self._forms(matched["text"])
        return {name: matched[name] for name in DOCUMENT_KEY} | {
            "entities": [list(hashes) for hashes in entities_by_row.values()],
            "forms": [
                np.union1d(term_hashes[i], prefix_hashes[i])
                for i in range(len(matched))
            ],
        }

    def sanitised(self, text: str, risky_forms: list[int] | None) -> dict:
        spans = self._finder.find(text)
        edits = [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
        if risky_forms:
            starts, prefix_ends, ends, term_hashes, prefix_hashes = self._forms_outside(
                text, spans
            )
            is_risky = np.isin(term_hashes, risky_forms)
            offsets = (
                array[is_risky].tolist() for array in (starts, prefix_ends, ends)
            )
            for start, prefix_end, end, should_remove in zip(
                *offsets, np.isin(prefix_hashes[is_risky], risky_forms)
            ):
                spans.append(
                    Span(REMOVED if should_remove else GENERALISED, start, end)
                )
                edits.append(
                    (
                        start,
                        end,
                        "[REMOVED]" if should_remove else f"{text[start:prefix_end]}*",
                    )
                )
            spans.sort(key=lambda span: span.kind == REMOVED)

        parts, cursor = [], 0
        for start, end, replacement in sorted(
            edits, key=lambda edit: (edit[0], -edit[1])
        ):
            if end > cursor:
                parts += [text[cursor:start], replacement]
                cursor = end
        return {"text": "".join([*parts, text[cursor:]]), "spans": spans}


def _per_worker_processor(docs: DataFrame, rules: PrivacyRules) -> WorkerCache:
    return WorkerCache(docs.sparkSession, _TextProcessor, tuple(rules.names))


def _may_contain_entity(text: Column, rules: PrivacyRules) -> Column:
    return text.isNotNull() if rules.names else text.rlike(PREFILTER_PATTERN)


def _extract_mentions(
    docs: DataFrame, processor: WorkerCache, rules: PrivacyRules
) -> DataFrame:
    """Return each document that contains ``entities``, with its term and prefix ``forms``."""
    candidates = select_keyed_text(docs).where(
        _may_contain_entity(F.col("text"), rules)
    )
    schema = "doc_id long, digest long, entities array<binary>, forms array<long>"
    return materialize_iteration(
        map_blocks(candidates, lambda batch: processor.get().mentions(batch), schema)
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``entity``, with ``copies`` and ``with_entity`` counts.

    Entities that occur in exactly the same texts have identical scores and are merged. This avoids
    pairing every address in a long list with every term in that list.
    """
    exploded = mentions.select("digest", F.explode("entities").alias("entity"))
    text_counts = exploded.groupBy("digest", "entity").agg(F.count("*").alias("copies"))
    totals = text_counts.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), F.bit_xor("digest").alias("texts")
    )
    with_totals = join_lookup(text_counts, totals, ["entity"], "inner")
    merged = with_totals.select(
        "digest", F.col("texts").alias("entity"), "copies", "with_entity"
    )
    return materialize_iteration(merged.distinct())


def _find_disclosures(
    docs: DataFrame, mentions: DataFrame, processor: WorkerCache, rules: PrivacyRules
) -> DataFrame:
    """Return (``digest``, ``form``) pairs where the form discloses an entity in that text."""
    partial_counts = map_blocks(
        select_keyed_text(docs).select("text"),
        lambda batch: processor.get().document_counts(batch),
        "form long, with_form long",
    )
    form_counts = partial_counts.groupBy("form").agg(
        F.sum("with_form").alias("with_form")
    )
    entities = _aggregate_entities(mentions)
    scores = _DisclosureScores(docs.count(), rules.max_disclosure)
    frequency_bounds = entities.groupBy("digest", "copies").agg(
        F.max("with_entity").alias("commonest"), F.min("with_entity").alias("rarest")
    )
    texts = (
        mentions.select("digest", "forms")
        .dropDuplicates(["digest"])
        .join(frequency_bounds, "digest")
    )
    terms = join_lookup(
        texts.withColumn("form", F.explode("forms")).drop("forms"),
        form_counts,
        ["form"],
    )
    # Upper bound: a pair cannot co-occur more often than its entity occurs. A term that is safe at
    # that bound for a text's most frequent entity is safe for all of the text's entities.
    terms = materialize_iteration(
        terms.where(scores.discloses("commonest", "commonest", "with_form"))
    )
    # Lower bound: a pair co-occurs in every copy of the text. This alone resolves all terms that
    # appear in only one distinct text.
    is_confirmed = scores.discloses("copies", "rarest", "with_form")
    unresolved = join_lookup(
        terms, terms.where(~is_confirmed).select("form").distinct(), ["form"], "semi"
    )
    cooccurrences = overlaps(
        entities.select(F.struct("with_entity", "entity"), "digest", "copies"),
        materialize_iteration(unresolved).select(
            F.struct("with_form", "form"), "digest", F.lit(1)
        ),
    )
    disclosures = (
        df.select("place", "right.form")
        for df in _find_disclosing_cooccurrences(cooccurrences, scores)
    )
    return reduce(
        DataFrame.union, disclosures, terms.where(is_confirmed).select("digest", "form")
    )


def _find_disclosing_cooccurrences(
    cooccurrences: Overlaps, scores: _DisclosureScores
) -> Iterator[DataFrame]:
    """Yield DataFrames of texts (``place``) where a ``right`` term discloses a ``left`` entity.

    Dense texts with many entities and terms, such as directories, are handled through ``crowds``,
    which pairs profiles instead of individual items. Among entities that share the same dense
    texts with a term, the least frequent one reaches the disclosure threshold first.
    """
    freq_cols = ("left.with_entity", "right.with_form")
    profile_cols = ["left_profile", "right_profile"]
    risky_pairs = materialize_iteration(
        cooccurrences.including().where(scores.discloses("overlap", *freq_cols))
    )
    yield join_lookup(
        cooccurrences.direct, risky_pairs.drop("overlap"), ["left", "right"], "semi"
    )
    if dense := cooccurrences.crowds:
        with_profiles = join_lookup(
            join_lookup(risky_pairs, dense.left, ["left"], "inner"),
            dense.right,
            ["right"],
        )
        risky_profiles = with_profiles.select("right", *profile_cols).distinct()
        yield join_lookup(dense.meetings, risky_profiles, profile_cols, "inner")

        rarest = dense.left.groupBy("left_profile").agg(F.min("left").alias("left"))
        profile_pairs = join_lookup(
            dense.meetings,
            join_lookup(dense.between, rarest, ["left_profile"]),
            profile_cols,
        )
        riskiest_entity = F.max_by(
            F.struct("left", "in_crowds"), scores.reach("in_crowds", freq_cols[0])
        )
        riskiest_pairs = profile_pairs.groupBy("place", "right_profile").agg(
            riskiest_entity.alias("best")
        )
        terms = join_lookup(riskiest_pairs, dense.right, ["right_profile"]).select(
            "place", "right", "best.*"
        )
        yield terms.where(scores.discloses("in_crowds", *freq_cols))


def _collect_terms_to_redact(mentions: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Collect each document's disclosing term and prefix hashes into a ``risky`` array."""
    risky_forms = disclosures.groupBy("digest").agg(
        F.collect_set("form").alias("risky")
    )
    return materialize_iteration(
        join_lookup(
            mentions.select(*DOCUMENT_KEY).distinct(), risky_forms, ["digest"], "inner"
        )
    )


def _with_sanitised_result(
    docs: DataFrame, rules: PrivacyRules
) -> tuple[DataFrame, Column]:
    """Add a struct of sanitised ``text`` and ``spans``, and return the DataFrame and that column.

    The struct is null for rows with nothing to redact.
    """
    processor = _per_worker_processor(docs, rules)
    mentions = _extract_mentions(docs, processor, rules)
    redactions = _collect_terms_to_redact(
        mentions, _find_disclosures(docs, mentions, processor, rules)
    )
    n_values = redactions.agg(F.sum(len(DOCUMENT_KEY) + F.size("risky"))).first()[0]
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def sanitise_batch(texts: pa.Array, risky_forms: pa.Array) -> pa.Array:
        records = [
            (
                processor.get().sanitised(*(value.as_py() for value in row))
                if row[0].is_valid
                else None
            )
            for row in zip(texts, risky_forms)
        ]
        return pa.array(
            [record if record and record["spans"] else None for record in records],
            arrow_type,
        )

    temp_col = temp_column_name("hidden")
    text = valid_utf8_text()
    candidate_text = F.when(_may_contain_entity(text, rules), text)
    result = sanitise_batch(candidate_text, F.col(temp_col)["risky"])
    return with_findings(docs, redactions, temp_col, n_values or 0).withColumn(
        temp_col, result
    ), F.col(temp_col)


def find_personal_data(
    docs: DataFrame, rules: PrivacyRules = PrivacyRules()
) -> DataFrame:
    """Return ``doc_id``, personal data ``spans`` (kind, start, end) and the sanitised ``text``.

    Spans are ordered by kind, identifiers first, then by start. An identifier is replaced by its
    kind in brackets; a nested identifier is covered by the enclosing replacement. A disclosing term
    is redacted throughout every document where it co-occurs with its entity, so texts without
    entities never change. The disclosure threshold is inclusive.

    Null and empty texts are returned unchanged, with no spans. Null ``doc_id`` values and duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    df, result = _with_sanitised_result(docs.select("doc_id", "text"), rules)
    return df.select(
        "doc_id",
        F.coalesce(result["spans"], F.array()).alias("spans"),
        F.coalesce(result["text"], "text").alias("text"),
    )


def sanitise(docs: DataFrame, rules: PrivacyRules = PrivacyRules()) -> DataFrame:
    """Redact ``text`` as in ``find_personal_data``, preserving all rows and columns.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    df, result = _with_sanitised_result(docs, rules)
    updates = {"text": result["text"], "n_chars": F.length(result["text"])}
    columns = {name: column_named(name) for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = F.coalesce(updates[name], name).alias(name)
    return df.select(*columns.values())
